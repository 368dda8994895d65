SELECT movie_id, count(rating) AS count, avg(rating)::DOUBLE AS avg_rating FROM fact GROUP BY movie_id
