WITH usable AS (
    SELECT user_id, movie_id, rating, ts
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND ts IS NOT NULL AND NOT isnan(rating)
),
cls AS (
    SELECT CASE
             WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'null_field'
             WHEN isnan(rating) THEN 'nan_rating'
             WHEN rating < 0.5 OR rating > 5.0 THEN 'rating_out_of_range'
             WHEN rating * 2 <> floor(rating * 2) THEN 'rating_not_half_step'
             WHEN ts < 788918400 OR ts >= 1798761600 THEN 'ts_out_of_span'
             ELSE 'ok' END AS c
    FROM ratings
),
counts AS (
    SELECT c, count(*) AS n FROM cls GROUP BY c
    UNION ALL
    SELECT 'duplicate_row', coalesce(sum(k - 1), 0)
    FROM (SELECT count(*) AS k FROM ratings GROUP BY user_id, movie_id, rating, ts)
    UNION ALL
    SELECT 'rerated_pair', count(*)
    FROM (
        SELECT user_id, movie_id FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM usable)
        GROUP BY user_id, movie_id HAVING count(*) > 1
    )
),
names AS (
    SELECT * FROM (VALUES ('null_field'), ('nan_rating'), ('rating_out_of_range'), ('rating_not_half_step'),
                          ('ts_out_of_span'), ('ok'), ('duplicate_row'), ('rerated_pair')) t(check_name)
)
SELECT names.check_name, coalesce(counts.n, 0)::BIGINT AS n
FROM names LEFT JOIN counts ON names.check_name = counts.c
