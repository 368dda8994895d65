SELECT user_id, movie_id, rating, "timestamp", liked FROM liked
