SELECT r.model, r.user_id, r.movie_id, r.rank, r.score,
       CASE WHEN m.movie_id IS NULL THEN '?' ELSE m.title END AS title,
       CASE WHEN m.movie_id IS NULL THEN '' ELSE m.genres END AS genres
FROM rec_lists r LEFT JOIN movies m ON r.movie_id = m.movie_id
