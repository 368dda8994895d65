, flagged AS (
    SELECT CASE
             WHEN r.user_id IS NULL THEN 'null_user'
             WHEN r.movie_id IS NULL THEN 'null_movie'
             WHEN r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) THEN 'unknown_user'
             WHEN r.movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'unknown_movie'
             WHEN r."timestamp" IS NULL THEN 'null_timestamp'
           END AS reason
    FROM ratings r
)
SELECT reason, count(*) AS rows FROM flagged WHERE reason IS NOT NULL GROUP BY reason
