SELECT CAST(row_number() OVER (ORDER BY "timestamp" ASC NULLS LAST, user_id ASC NULLS LAST,
                                   movie_id ASC NULLS LAST, rating ASC NULLS LAST) AS INTEGER) AS position,
       user_id, movie_id, rating, "timestamp"
FROM fact
ORDER BY "timestamp" ASC NULLS LAST, user_id ASC NULLS LAST, movie_id ASC NULLS LAST, rating ASC NULLS LAST
LIMIT 5
