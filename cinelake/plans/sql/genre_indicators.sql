, vocab AS (
    SELECT genre, CAST(row_number() OVER (ORDER BY genre) - 1 AS INTEGER) AS position
    FROM (SELECT DISTINCT unnest(genres_list) AS genre FROM movie_genres)
)
SELECT g.movie_id, v.genre, v.position, CASE WHEN list_contains(g.genres_list, v.genre) THEN 1 ELSE 0 END AS indicator
FROM movie_genres g CROSS JOIN vocab v
