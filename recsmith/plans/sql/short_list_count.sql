WITH lens AS (
    SELECT model, user_id, count(*) AS len FROM (SELECT DISTINCT * FROM rec_lists) GROUP BY model, user_id
)
SELECT model, count(*)::BIGINT AS n_lists, count(*) FILTER (WHERE len < 10)::BIGINT AS n_short
FROM lens GROUP BY model
