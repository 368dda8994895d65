SELECT rating, count(*) AS count FROM fact WHERE rating IS NOT NULL GROUP BY rating
