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
)
SELECT s.movie_id, count(*)::BIGINT AS n_ratings, count(DISTINCT s.user_id)::BIGINT AS n_users,
       avg(s.rating) AS mean_rating,
       bool_or(m.movie_id IS NOT NULL) AS in_catalog
FROM split s LEFT JOIN (SELECT DISTINCT movie_id FROM movies) m ON s.movie_id = m.movie_id
WHERE s.split IN ('train', 'val')
GROUP BY s.movie_id
