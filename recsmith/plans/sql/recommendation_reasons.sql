WITH recs AS (SELECT user_id, rank, movie_id FROM (SELECT DISTINCT * FROM rec_lists WHERE model = 'als')),
liked AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND NOT isnan(rating) AND rating >= 4.0
),
units AS (SELECT id, features::DOUBLE[] AS v, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS norm FROM movie_factors),
pairs AS (
    SELECT r.user_id, r.rank, r.movie_id, l.movie_id AS reason_id,
           CASE WHEN a.norm = 0 OR b.norm = 0 THEN 0 ELSE list_dot_product(a.v, b.v) / (a.norm * b.norm) END AS cosine
    FROM recs r
    JOIN liked l ON l.user_id = r.user_id AND l.movie_id <> r.movie_id
    JOIN units a ON a.id = r.movie_id
    JOIN units b ON b.id = l.movie_id
),
best AS (
    SELECT * FROM pairs WHERE round(cosine, 9) > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, rank, movie_id ORDER BY round(cosine, 9) DESC, reason_id) = 1
)
SELECT r.user_id, r.rank, r.movie_id, b.reason_id, round(b.cosine, 4) AS similarity,
       CASE WHEN b.reason_id IS NULL THEN NULL WHEN m.movie_id IS NULL THEN '?' ELSE m.title END AS reason_title
FROM recs r
LEFT JOIN best b ON b.user_id = r.user_id AND b.rank = r.rank AND b.movie_id = r.movie_id
LEFT JOIN movies m ON m.movie_id = b.reason_id
