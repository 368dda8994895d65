SELECT (SELECT count(DISTINCT user_id) FROM users) AS users,
       (SELECT count(DISTINCT movie_id) FROM movies) AS movies,
       (SELECT count(*) FROM fact) AS ratings,
       (SELECT avg(rating) FROM fact)::DOUBLE AS mean_rating
