WITH firsts AS (
    SELECT model, user_id, arg_min(movie_id, rank) AS movie_id FROM rec_lists GROUP BY model, user_id
),
cnt AS (SELECT model, movie_id, count(*) AS c FROM firsts GROUP BY model, movie_id),
tot AS (SELECT model, sum(c) AS n_users FROM cnt GROUP BY model),
best AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY c DESC, movie_id) AS rn FROM cnt
)
SELECT b.model, t.n_users::BIGINT AS n_users, b.movie_id AS top_movie, b.c::BIGINT AS n_top,
       round(b.c::DOUBLE / t.n_users, 5) AS share
FROM best b JOIN tot t ON b.model = t.model WHERE b.rn = 1
