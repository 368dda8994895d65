, days AS (
    SELECT *, (("timestamp"::HUGEINT - ((("timestamp"::HUGEINT % 86400) + 86400) % 86400)) // 86400) AS d
    FROM history_genres
),
dated AS (
    SELECT *, CASE WHEN d BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + CAST(d AS INTEGER) END AS dt FROM days
)
SELECT genre, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, count(*) AS ratings,
       (sum(liked) / count(*))::DOUBLE AS liked_share
FROM dated WHERE dt IS NOT NULL GROUP BY 1, 2, 3
