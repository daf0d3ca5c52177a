WITH usable AS (
    SELECT user_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND ts IS NOT NULL AND NOT isnan(rating)
), per_user AS (SELECT user_id, count(*) AS n FROM usable GROUP BY user_id)
SELECT count(*) FILTER (WHERE n < 5)::BIGINT AS excluded_users FROM per_user
