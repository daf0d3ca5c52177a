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
hist AS (
    SELECT user_id, position, movie_id, rating FROM (
        SELECT user_id, movie_id, rating,
               row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS position
        FROM usable
    ) WHERE position <= 20
),
lists AS (SELECT DISTINCT model, user_id, movie_id, rank, score FROM rec_lists),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY rank, movie_id, score NULLS FIRST) AS position
    FROM lists
),
mg AS (
    SELECT movie_id, genre, min(p)::INTEGER AS position
    FROM (
        SELECT movie_id, trim(e.g) AS genre, e.p AS p
        FROM (
            SELECT movie_id, unnest(list_transform(string_split(genres, '|'), lambda x, i: {'g': x, 'p': i})) AS e
            FROM movies WHERE genres IS NOT NULL
        )
    )
    WHERE genre <> '' AND genre <> '(no genres listed)'
    GROUP BY movie_id, genre
),
src AS (
    SELECT user_id, 'history' AS source, position, movie_id FROM hist
    UNION ALL
    SELECT user_id, 'recs' AS source, position, movie_id FROM pos WHERE model = 'als' AND position <= 12
),
counted AS (
    SELECT s.user_id, s.source, g.genre, count(*) AS n, min(s.position * 100000 + g.position) AS first_seen
    FROM src s JOIN mg g ON s.movie_id = g.movie_id
    GROUP BY s.user_id, s.source, g.genre
),
profile AS (
    SELECT user_id, source, genre, n,
           row_number() OVER (PARTITION BY user_id, source ORDER BY n DESC, first_seen, genre) AS rank
    FROM counted
),
als_users AS (SELECT DISTINCT user_id FROM rec_lists WHERE model = 'als'),
lead AS (SELECT user_id, genre FROM profile WHERE source = 'recs' AND rank = 1)
SELECT l.genre, count(*)::BIGINT AS n_users
FROM als_users u LEFT JOIN lead l ON u.user_id = l.user_id
GROUP BY l.genre
