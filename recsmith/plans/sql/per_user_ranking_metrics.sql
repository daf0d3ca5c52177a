WITH usable AS (
    SELECT user_id, movie_id, rating, ts
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND ts IS NOT NULL AND NOT isnan(rating)
),
ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY user_id ORDER BY ts, movie_id) AS rk,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM usable
),
split AS (
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN n < 5 THEN 'train'
                WHEN (rk - 1)::DOUBLE / (n - 1) < 0.70 THEN 'train'
                WHEN (rk - 1)::DOUBLE / (n - 1) < 0.85 THEN 'val'
                ELSE 'test' END AS split
    FROM ranked
),
rel AS (
    SELECT DISTINCT user_id, movie_id FROM split WHERE split = 'test' AND rating >= 4.0
),
nrel AS (SELECT user_id, count(*) AS n_rel FROM rel GROUP BY user_id),
lists AS (SELECT DISTINCT model, user_id, movie_id, rank, score FROM rec_lists),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY rank, movie_id, score NULLS FIRST) AS position
    FROM lists
),
top10 AS (SELECT * FROM pos WHERE position <= 10),
flag AS (
    SELECT t.model, t.user_id, t.movie_id, t.position, r.movie_id IS NOT NULL AS is_rel
    FROM top10 t LEFT JOIN rel r ON t.user_id = r.user_id AND t.movie_id = r.movie_id
),
per AS (
    SELECT model, user_id,
           count(DISTINCT CASE WHEN is_rel THEN movie_id END) AS hits,
           coalesce(sum(CASE WHEN is_rel THEN 1.0 / log2(position + 1) END), 0.0) AS dcg
    FROM flag GROUP BY model, user_id
),
pu AS (
    SELECT p.model, p.user_id, p.hits::INTEGER AS hits,
           p.hits::DOUBLE / 10 AS precision,
           p.hits::DOUBLE / n.n_rel AS recall,
           p.dcg,
           p.dcg / list_sum(list_transform(range(1, least(10, n.n_rel) + 1), lambda i: 1.0 / log2(i + 1))) AS ndcg
    FROM per p JOIN nrel n ON p.user_id = n.user_id
)
SELECT model, user_id, hits, precision, recall, dcg, ndcg FROM pu
