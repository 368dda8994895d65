SELECT movie_id, title, genres, genres_list FROM movie_genres
