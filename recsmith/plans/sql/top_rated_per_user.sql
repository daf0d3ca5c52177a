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
)
SELECT user_id, position::INTEGER AS position, movie_id, rating FROM hist
