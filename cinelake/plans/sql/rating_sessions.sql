, kept AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN "timestamp"::HUGEINT - lag("timestamp") OVER w <= 1800 THEN 0 ELSE 1 END AS begins
    FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp")
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY "timestamp") AS session FROM marked)
SELECT user_id, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS ratings,
       count(DISTINCT movie_id) AS movies
FROM numbered GROUP BY user_id, session
