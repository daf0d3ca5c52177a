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
support AS (
    SELECT movie_id, count(*) AS n_ratings FROM split WHERE split IN ('train', 'val') GROUP BY movie_id
),
elig AS (SELECT movie_id, n_ratings FROM support WHERE n_ratings >= 20),
listed AS (
    SELECT DISTINCT model, movie_id FROM rec_lists
    UNION
    SELECT DISTINCT 'catalog', movie_id FROM usable
),
rows AS (
    SELECT l.model, coalesce(s.n_ratings, 0) AS support FROM listed l LEFT JOIN support s ON l.movie_id = s.movie_id
)
SELECT model, count(*)::BIGINT AS n_movies, round(avg(support), 2) AS mean_support,
       round(quantile_cont(support, 0.5), 2) AS median_support
FROM rows GROUP BY model
