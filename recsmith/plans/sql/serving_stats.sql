SELECT (SELECT count(DISTINCT user_id) FROM rec_lists WHERE model = 'als')::BIGINT AS n_users,
       (SELECT count(*) FROM movies)::BIGINT AS n_movies,
       (SELECT coalesce(max(len(features)), 0) FROM movie_factors)::INTEGER AS factor_rank
