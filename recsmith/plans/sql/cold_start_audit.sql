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
t AS (
    SELECT s.rating, uf.features AS uf, mf.features AS mf,
           CASE WHEN uf.id IS NOT NULL AND mf.id IS NOT NULL THEN list_reduce(list_transform(uf.features, lambda x, i: x::DOUBLE * (mf.features)[i]::DOUBLE), lambda acc, x: acc + x) END AS p
    FROM split s LEFT JOIN user_factors uf ON s.user_id = uf.id LEFT JOIN movie_factors mf ON s.movie_id = mf.id
    WHERE s.split = 'test'
)
SELECT count(*)::BIGINT AS n_test,
       count(*) FILTER (WHERE uf IS NULL)::BIGINT AS n_cold_user,
       count(*) FILTER (WHERE mf IS NULL)::BIGINT AS n_cold_movie,
       count(p)::BIGINT AS n_scored,
       round(sqrt(avg((p - rating) * (p - rating))), 5) AS rmse_scored,
       round(sqrt(avg((coalesce(p, (SELECT m FROM g)) - rating) * (coalesce(p, (SELECT m FROM g)) - rating))), 5) AS rmse_filled
FROM t
