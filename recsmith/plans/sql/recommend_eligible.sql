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
support AS (
    SELECT movie_id, count(*) AS n_ratings FROM split WHERE split IN ('train', 'val') GROUP BY movie_id
),
elig AS (SELECT movie_id, n_ratings FROM support WHERE n_ratings >= 20),
users AS (SELECT id, features FROM user_factors WHERE id IN (SELECT user_id FROM rel)),
cands AS (SELECT id, features FROM movie_factors WHERE id IN (SELECT movie_id FROM elig)),
scored AS (
    SELECT u.id AS user_id, m.id AS movie_id, list_reduce(list_transform(u.features, lambda x, i: x::DOUBLE * (m.features)[i]::DOUBLE), lambda acc, x: acc + x) AS score FROM users u CROSS JOIN cands m
),
top_scored AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM scored)
SELECT user_id, movie_id, rank::INTEGER AS rank, score FROM top_scored WHERE rank <= 10
