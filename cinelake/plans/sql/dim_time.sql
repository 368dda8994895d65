, days AS (
    SELECT "timestamp",
           (("timestamp"::HUGEINT - ((("timestamp"::HUGEINT % 86400) + 86400) % 86400)) // 86400) AS d
    FROM (SELECT DISTINCT "timestamp" FROM ratings)
),
dates AS (
    SELECT "timestamp", CASE WHEN d BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + CAST(d AS INTEGER) END AS dt
    FROM days
)
SELECT "timestamp" AS time_id, "timestamp",
       CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
       CAST(day(dt) AS INTEGER) AS day, CAST(dayofweek(dt) + 1 AS INTEGER) AS day_of_week
FROM dates
