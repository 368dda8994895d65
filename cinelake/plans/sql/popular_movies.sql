, stats AS (SELECT movie_id, count(rating) AS count, avg(rating)::DOUBLE AS avg_rating FROM fact GROUP BY movie_id),
joined AS (SELECT s.movie_id, s.count, s.avg_rating, m.title, m.genres FROM stats s LEFT JOIN movies m ON s.movie_id = m.movie_id)
SELECT CAST(row_number() OVER (ORDER BY count DESC, avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST,
                                   title ASC NULLS LAST, genres ASC NULLS LAST) AS INTEGER) AS rank,
       movie_id, count, avg_rating, title, genres
FROM joined
ORDER BY count DESC, avg_rating DESC NULLS LAST, movie_id ASC NULLS LAST, title ASC NULLS LAST, genres ASC NULLS LAST
LIMIT 15
