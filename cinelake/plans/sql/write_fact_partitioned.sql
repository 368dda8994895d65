, days AS (
    SELECT *, (("timestamp"::HUGEINT - ((("timestamp"::HUGEINT % 86400) + 86400) % 86400)) // 86400) AS d FROM fact
),
dated AS (
    SELECT *, CASE WHEN d BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + CAST(d AS INTEGER) END AS dt FROM days
)
SELECT user_id, movie_id, rating, "timestamp", CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month FROM dated
