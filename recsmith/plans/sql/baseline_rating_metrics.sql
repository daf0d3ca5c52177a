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
g AS (SELECT avg(rating) AS m FROM split WHERE split IN ('train', 'val')),
means AS (SELECT movie_id, avg(rating) AS m FROM split WHERE split IN ('train', 'val') GROUP BY movie_id),
preds AS (
    SELECT 'global_mean' AS model, s.rating, g.m AS prediction FROM split s, g WHERE s.split = 'test'
    UNION ALL
    SELECT 'item_mean', s.rating, coalesce(means.m, g.m)
    FROM split s CROSS JOIN g LEFT JOIN means ON s.movie_id = means.movie_id WHERE s.split = 'test'
)
SELECT model, count(*)::BIGINT AS n_rows,
       round(sqrt(avg((prediction - rating) * (prediction - rating))), 5) AS rmse,
       round(avg(abs(prediction - rating)), 5) AS mae
FROM preds GROUP BY model
