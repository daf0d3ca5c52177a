WITH mg AS (
    SELECT movie_id, genre, min(p)::INTEGER AS position
    FROM (
        SELECT movie_id, trim(e.g) AS genre, e.p AS p
        FROM (
            SELECT movie_id, unnest(list_transform(string_split(genres, '|'), lambda x, i: {'g': x, 'p': i})) AS e
            FROM movies WHERE genres IS NOT NULL
        )
    )
    WHERE genre <> '' AND genre <> '(no genres listed)'
    GROUP BY movie_id, genre
)
SELECT movie_id, genre, position FROM mg
