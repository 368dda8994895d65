, days AS (
    SELECT *, (("timestamp"::HUGEINT - ((("timestamp"::HUGEINT % 86400) + 86400) % 86400)) // 86400) AS d FROM fact
),
dated AS (
    SELECT *, CASE WHEN d BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + CAST(d AS INTEGER) END AS dt FROM days
)
SELECT CAST(dayofweek(dt) + 1 AS INTEGER) AS day_of_week, count(*) AS ratings, avg(rating)::DOUBLE AS mean_rating,
       count(DISTINCT user_id) AS users
FROM dated WHERE dt IS NOT NULL GROUP BY 1
