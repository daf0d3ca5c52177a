WITH rows_once AS (
    SELECT DISTINCT model, user_id, movie_id, rank, CASE WHEN NOT isnan(score) THEN score END AS score FROM rec_lists
),
lists AS (
    SELECT model, user_id, count(*) AS n,
           list_sort(list(rank)) <> range(1, count(*) + 1) AS rank_gap
    FROM rows_once GROUP BY model, user_id
),
repeated AS (
    SELECT DISTINCT model, user_id FROM rows_once GROUP BY model, user_id, movie_id HAVING count(DISTINCT rank) > 1
),
rises AS (
    SELECT DISTINCT b.model, b.user_id
    FROM rows_once a JOIN rows_once b ON a.model = b.model AND a.user_id = b.user_id AND a.rank < b.rank AND a.score < b.score
),
failures AS (
    SELECT model, user_id, 'rank_gap' AS check_name FROM lists WHERE rank_gap
    UNION ALL SELECT model, user_id, 'repeated_movie' FROM repeated
    UNION ALL SELECT model, user_id, 'score_rise' FROM rises
    UNION ALL SELECT model, user_id, 'short_list' FROM lists WHERE n < 20
    UNION ALL SELECT model, user_id, 'unknown_user' FROM lists
              WHERE user_id NOT IN (SELECT user_id FROM ratings WHERE user_id IS NOT NULL)
),
counts AS (
    SELECT model, check_name, count(*) AS n FROM failures GROUP BY ALL
    UNION ALL
    SELECT model, 'sound', count(*) FROM lists
    WHERE (model, user_id) NOT IN (SELECT (model, user_id) FROM failures) GROUP BY model
),
names AS (
    SELECT unnest(['rank_gap', 'repeated_movie', 'score_rise', 'short_list', 'unknown_user', 'sound']) AS check_name
)
SELECT m.model, names.check_name, coalesce(counts.n, 0)::BIGINT AS n_lists
FROM (SELECT DISTINCT model FROM rec_lists) m CROSS JOIN names
LEFT JOIN counts ON counts.model = m.model AND counts.check_name = names.check_name
