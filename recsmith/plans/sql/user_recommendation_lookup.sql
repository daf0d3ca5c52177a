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
reqs AS (SELECT request_id, user_id, k_used FROM checked WHERE reason IS NULL AND endpoint = 'recommendations'),
stored AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank, movie_id, score NULLS FIRST) AS p
    FROM (SELECT DISTINCT * FROM rec_lists WHERE model = 'als')
)
SELECT q.request_id, s.user_id, s.rank, s.movie_id, round(s.score, 4) AS score,
       CASE WHEN m.movie_id IS NULL THEN '?' ELSE m.title END AS title,
       CASE WHEN m.movie_id IS NULL THEN '' ELSE m.genres END AS genres
FROM reqs q JOIN stored s ON q.user_id = s.user_id AND s.p <= q.k_used
LEFT JOIN movies m ON s.movie_id = m.movie_id
