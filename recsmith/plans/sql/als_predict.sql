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
pred AS (
    SELECT s.user_id, s.movie_id, s.rating, list_reduce(list_transform(uf.features, lambda x, i: x::DOUBLE * (mf.features)[i]::DOUBLE), lambda acc, x: acc + x) AS prediction
    FROM split s JOIN user_factors uf ON s.user_id = uf.id JOIN movie_factors mf ON s.movie_id = mf.id
    WHERE s.split = 'test'
)
SELECT user_id, movie_id, rating, prediction FROM pred
