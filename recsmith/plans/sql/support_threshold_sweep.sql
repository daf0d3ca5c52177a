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
catalog AS (SELECT count(DISTINCT movie_id) AS size FROM split),
support AS (
    SELECT movie_id, count(*) AS n_ratings FROM split WHERE split IN ('train', 'val') GROUP BY movie_id
),
floors AS (SELECT * FROM (VALUES (1), (5), (20), (50), (100)) AS t(min_support)),
users AS (SELECT id, features FROM user_factors WHERE id IN (SELECT user_id FROM rel)),
cands AS (
    SELECT f.min_support, m.id, m.features
    FROM floors f JOIN support s ON s.n_ratings >= f.min_support JOIN movie_factors m ON m.id = s.movie_id
),
n_cands AS (SELECT min_support, count(*) AS n_candidates FROM cands GROUP BY min_support),
scored AS (
    SELECT c.min_support, u.id AS user_id, c.id AS movie_id,
           list_reduce(list_transform(u.features, lambda x, i: x::DOUBLE * (c.features)[i]::DOUBLE), lambda acc, x: acc + x) AS score
    FROM users u CROSS JOIN cands c
),
top_scored AS (
    SELECT *, row_number() OVER (PARTITION BY min_support, user_id ORDER BY score DESC, movie_id) AS position
    FROM scored
),
top10 AS (SELECT * FROM top_scored WHERE position <= 10),
flag AS (
    SELECT t.min_support, t.user_id, t.movie_id, t.position, r.movie_id IS NOT NULL AS is_rel
    FROM top10 t LEFT JOIN rel r ON t.user_id = r.user_id AND t.movie_id = r.movie_id
),
per AS (
    SELECT min_support, user_id,
           count(DISTINCT CASE WHEN is_rel THEN movie_id END) AS hits,
           coalesce(sum(CASE WHEN is_rel THEN 1.0 / log2(position + 1) END), 0.0) AS dcg
    FROM flag GROUP BY min_support, user_id
),
pu AS (
    SELECT p.min_support,
           p.hits::DOUBLE / 10 AS precision,
           p.hits::DOUBLE / n.n_rel AS recall,
           p.dcg / list_sum(list_transform(range(1, least(10, n.n_rel) + 1), lambda i: 1.0 / log2(i + 1))) AS ndcg
    FROM per p JOIN nrel n ON p.user_id = n.user_id
),
agg AS (
    SELECT min_support, count(*) AS n, avg(precision) AS p, avg(recall) AS r, avg(ndcg) AS nd
    FROM pu GROUP BY min_support
),
cov AS (
    SELECT t.min_support,
           CASE WHEN c.size = 0 THEN 0.0 ELSE round(count(DISTINCT t.movie_id)::DOUBLE / c.size, 5) END AS coverage
    FROM top10 t CROSS JOIN catalog c GROUP BY t.min_support, c.size
),
firsts AS (SELECT min_support, movie_id FROM top10 WHERE position = 1),
first_counts AS (SELECT min_support, movie_id, count(*) AS c FROM firsts GROUP BY min_support, movie_id),
lead AS (
    SELECT min_support, round(max(c)::DOUBLE / sum(c), 5) AS lead_share FROM first_counts GROUP BY min_support
)
SELECT f.min_support::INTEGER AS min_support,
       coalesce(nc.n_candidates, 0)::BIGINT AS n_candidates,
       coalesce(a.n, 0)::BIGINT AS n_users,
       round(coalesce(a.p, 0.0), 5) AS precision_at_k,
       round(coalesce(a.r, 0.0), 5) AS recall_at_k,
       round(coalesce(a.nd, 0.0), 5) AS ndcg_at_k,
       cv.coverage,
       l.lead_share
FROM floors f
LEFT JOIN n_cands nc ON f.min_support = nc.min_support
LEFT JOIN agg a ON f.min_support = a.min_support
LEFT JOIN cov cv ON f.min_support = cv.min_support
LEFT JOIN lead l ON f.min_support = l.min_support
