SELECT genre, count(*) AS count FROM (SELECT unnest(genres_list) AS genre FROM movie_genres) GROUP BY genre
