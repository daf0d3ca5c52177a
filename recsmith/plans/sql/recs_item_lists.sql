WITH lists AS (SELECT DISTINCT model, user_id, movie_id, rank, score FROM rec_lists),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY model, user_id ORDER BY rank, movie_id, score NULLS FIRST) AS position
    FROM lists
)
SELECT model, user_id, list(movie_id ORDER BY position) AS items, list(score ORDER BY position) AS scores
FROM pos GROUP BY model, user_id
