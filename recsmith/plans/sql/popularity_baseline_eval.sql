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
top AS (
    SELECT movie_id, row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS rank FROM support
    QUALIFY rank <= 10
),
hitrows AS (SELECT r.user_id, t.rank FROM rel r JOIN top t ON r.movie_id = t.movie_id),
pu AS (
    SELECT n.user_id, n.n_rel, count(h.rank) AS hits, coalesce(sum(1.0 / log2(h.rank + 1)), 0.0) AS dcg
    FROM nrel n LEFT JOIN hitrows h ON n.user_id = h.user_id
    GROUP BY n.user_id, n.n_rel
)
SELECT count(*)::BIGINT AS n_users,
       round(coalesce(avg(hits / 10.0), 0.0), 5) AS precision_at_k,
       round(coalesce(avg(hits::DOUBLE / n_rel), 0.0), 5) AS recall_at_k,
       round(coalesce(avg(dcg / list_sum(list_transform(range(1, least(10, n_rel) + 1), lambda i: 1.0 / log2(i + 1)))), 0.0), 5) AS ndcg_at_k
FROM pu
