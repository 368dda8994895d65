SELECT user_id, movie_id,
       arg_max(rating, ("timestamp", rating IS NOT NULL, coalesce(rating, -2147483648))) AS rating,
       max("timestamp") AS "timestamp",
       count(*) AS times_rated
FROM fact GROUP BY user_id, movie_id
