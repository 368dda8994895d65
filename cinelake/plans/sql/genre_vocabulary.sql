SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS position
FROM (SELECT DISTINCT unnest(genres_list) AS genre FROM movie_genres)
