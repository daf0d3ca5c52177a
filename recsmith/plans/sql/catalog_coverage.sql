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
models AS (SELECT DISTINCT model FROM rec_lists),
cat AS (SELECT count(DISTINCT movie_id) AS c FROM usable),
per AS (
    SELECT model, count(DISTINCT movie_id) AS n FROM pos
    WHERE position <= 10 AND user_id IN (SELECT user_id FROM rel)
    GROUP BY model
)
SELECT m.model, coalesce(p.n, 0)::BIGINT AS n_recommended, cat.c::BIGINT AS catalog_size,
       CASE WHEN cat.c = 0 THEN 0.0 ELSE round(coalesce(p.n, 0)::DOUBLE / cat.c, 5) END AS coverage
FROM models m LEFT JOIN per p ON m.model = p.model CROSS JOIN cat
