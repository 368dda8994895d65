SELECT movie_id, title, genres FROM movies
