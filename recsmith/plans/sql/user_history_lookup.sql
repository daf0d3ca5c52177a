WITH usable AS (
    SELECT user_id, movie_id, rating, ts
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND ts IS NOT NULL AND NOT isnan(rating)
),
hist AS (
    SELECT user_id, position, movie_id, rating FROM (
        SELECT user_id, movie_id, rating,
               row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS position
        FROM usable
    ) WHERE position <= 20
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
reqs AS (SELECT request_id, user_id, k_used FROM checked WHERE reason IS NULL AND endpoint = 'history')
SELECT q.request_id, h.user_id, h.position::INTEGER AS position, h.movie_id, h.rating,
       CASE WHEN m.movie_id IS NULL THEN '?' ELSE m.title END AS title,
       CASE WHEN m.movie_id IS NULL THEN '' ELSE m.genres END AS genres
FROM reqs q JOIN hist h ON q.user_id = h.user_id AND h.position <= q.k_used
LEFT JOIN movies m ON h.movie_id = m.movie_id
