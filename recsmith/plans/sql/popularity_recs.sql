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
counts AS (SELECT movie_id, count(*)::BIGINT AS n_ratings FROM split WHERE split IN ('train', 'val') GROUP BY movie_id),
top AS (
    SELECT (row_number() OVER (ORDER BY n_ratings DESC, movie_id ASC))::INTEGER AS rank, movie_id
    FROM counts ORDER BY n_ratings DESC, movie_id ASC LIMIT 10
),
users AS (SELECT DISTINCT user_id FROM split WHERE split = 'test' AND rating >= 4.0)
SELECT u.user_id, t.rank, t.movie_id FROM users u, top t
