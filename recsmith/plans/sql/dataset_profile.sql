WITH usable AS (
    SELECT user_id, movie_id, rating, ts
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND ts IS NOT NULL AND NOT isnan(rating)
),
base AS (
    SELECT count(*) AS n, count(DISTINCT user_id) AS u, count(DISTINCT movie_id) AS m FROM usable
)
SELECT n::BIGINT AS n_ratings, u::BIGINT AS n_users, m::BIGINT AS n_rated_movies,
       (SELECT count(*) FROM movies)::BIGINT AS n_catalog,
       CASE WHEN m > 0 THEN round(n::DOUBLE / m, 2) END AS ratings_per_movie,
       (SELECT count(*) FROM movies WHERE genres = '(no genres listed)')::BIGINT AS n_no_genres
FROM base
