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
pool AS (SELECT f.id, f.features FROM movie_factors f WHERE f.id IN (SELECT movie_id FROM elig)),
normed AS (
    SELECT id, sqrt(list_reduce(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE), lambda acc, x: acc + x)) AS norm, features
    FROM pool
),
units AS (
    SELECT id, list_transform(features, lambda x: x::DOUBLE / (CASE WHEN norm = 0 THEN 1.0 ELSE norm END)) AS u FROM normed
),
sim AS (
    SELECT a.id AS movie_id, b.id AS similar_id, list_reduce(list_transform(a.u, lambda x, i: x::DOUBLE * (b.u)[i]::DOUBLE), lambda acc, x: acc + x) AS cosine
    FROM units a JOIN units b ON a.id <> b.id
),
ranked_sim AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, similar_id) AS rank FROM sim
),
req AS (SELECT DISTINCT * FROM lookup_requests),
checked AS (
    SELECT *,
           CASE WHEN endpoint = 'stats' THEN NULL ELSE coalesce(k, 10) END::INTEGER AS k_used,
           CASE
             WHEN endpoint = 'recommendations' THEN
               CASE WHEN user_id IS NULL THEN 'missing_argument'
                    WHEN coalesce(k, 10) NOT BETWEEN 1 AND 20 THEN 'k_out_of_range' END
             WHEN endpoint = 'history' THEN
               CASE WHEN user_id IS NULL THEN 'missing_argument'
                    WHEN coalesce(k, 10) NOT BETWEEN 1 AND 50 THEN 'k_out_of_range' END
             WHEN endpoint = 'similar' THEN
               CASE WHEN movie_id IS NULL THEN 'missing_argument'
                    WHEN coalesce(k, 10) NOT BETWEEN 1 AND 50 THEN 'k_out_of_range' END
             WHEN endpoint = 'search' THEN
               CASE WHEN query IS NULL OR length(query) < 1 THEN 'missing_argument'
                    WHEN coalesce(k, 10) NOT BETWEEN 1 AND 50 THEN 'k_out_of_range' END
             WHEN endpoint = 'stats' THEN NULL
             ELSE 'missing_argument'
           END AS reason
    FROM req
),
reqs AS (SELECT request_id, movie_id, k_used FROM checked WHERE reason IS NULL AND endpoint = 'similar')
SELECT q.request_id, q.movie_id, r.rank::INTEGER AS rank, r.similar_id, round(r.cosine, 4) AS similarity,
       CASE WHEN m.movie_id IS NULL THEN '?' ELSE m.title END AS title,
       CASE WHEN m.movie_id IS NULL THEN '' ELSE m.genres END AS genres
FROM reqs q JOIN ranked_sim r ON q.movie_id = r.movie_id AND r.rank <= q.k_used
LEFT JOIN movies m ON r.similar_id = m.movie_id
