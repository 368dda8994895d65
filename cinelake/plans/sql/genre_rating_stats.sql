SELECT genre, count(*) AS ratings, count(rating) AS rated, avg(rating)::DOUBLE AS mean_rating,
       (sum(liked) / count(*))::DOUBLE AS liked_share
FROM history_genres GROUP BY genre
