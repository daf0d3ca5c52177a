WITH scored AS (
    SELECT u.id AS user_id, m.id AS movie_id, list_reduce(list_transform(u.features, lambda x, i: x::DOUBLE * (m.features)[i]::DOUBLE), lambda acc, x: acc + x) AS score
    FROM user_factors u CROSS JOIN movie_factors m
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM scored)
SELECT user_id, movie_id, rank::INTEGER AS rank, score FROM ranked WHERE rank <= 20
