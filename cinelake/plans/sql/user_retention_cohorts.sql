, days AS (
    SELECT user_id, (("timestamp"::HUGEINT - ((("timestamp"::HUGEINT % 86400) + 86400) % 86400)) // 86400) AS d FROM fact
),
months AS (
    SELECT DISTINCT user_id, 12 * year(dt) + month(dt) - 1 AS m
    FROM (SELECT user_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS dt FROM days WHERE d BETWEEN -719162 AND 2932896)
),
cohorts AS (SELECT user_id, min(m) AS c FROM months GROUP BY user_id),
sizes AS (SELECT c, count(*) AS cohort_users FROM cohorts GROUP BY c)
SELECT CAST(c // 12 AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, count(*) AS users, any_value(cohort_users) AS cohort_users,
       count(*) / any_value(cohort_users)::DOUBLE AS retention
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (c) GROUP BY c, m
