SELECT DISTINCT user_id, movie_id FROM fact
