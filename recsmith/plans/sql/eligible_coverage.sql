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
ne AS (SELECT count(*) AS n FROM elig),
models AS (SELECT DISTINCT model FROM rec_lists),
per AS (
    SELECT model, count(DISTINCT movie_id) AS n FROM rec_lists
    WHERE movie_id IN (SELECT movie_id FROM elig) GROUP BY model
)
SELECT m.model, coalesce(p.n, 0)::BIGINT AS n_listed, ne.n::BIGINT AS n_eligible,
       CASE WHEN ne.n = 0 THEN 0.0 ELSE round(coalesce(p.n, 0)::DOUBLE / ne.n, 5) END AS coverage
FROM models m LEFT JOIN per p ON m.model = p.model CROSS JOIN ne
