SELECT user_id, movie_id, rating, "timestamp", liked, title, genres FROM history
