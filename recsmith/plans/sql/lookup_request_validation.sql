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
)
SELECT request_id, requested_at, endpoint, k_used, reason IS NULL AS valid, reason FROM checked
