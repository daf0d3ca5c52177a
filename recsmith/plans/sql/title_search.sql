WITH req AS (SELECT DISTINCT * FROM lookup_requests),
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
reqs AS (SELECT request_id, lower(query) AS q, k_used FROM checked WHERE reason IS NULL AND endpoint = 'search'),
hits AS (
    SELECT r.request_id, r.k_used, m.movie_id, m.title, m.genres,
           row_number() OVER (PARTITION BY r.request_id ORDER BY length(m.title), m.movie_id) AS position
    FROM reqs r JOIN movies m ON m.title IS NOT NULL AND contains(lower(m.title), r.q)
)
SELECT request_id, position::INTEGER AS position, movie_id, title, genres FROM hits WHERE position <= k_used
