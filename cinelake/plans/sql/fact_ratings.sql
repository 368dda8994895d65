SELECT user_id, movie_id, rating, "timestamp" FROM fact
