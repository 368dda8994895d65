, distinct_messages AS (
    SELECT topic, "partition", "offset", any_value(value) AS value, any_value(timezone('UTC', "timestamp")) AS ts
    FROM rating_messages WHERE value IS NOT NULL AND octet_length(value) > 0
    GROUP BY topic, "partition", "offset"
)
SELECT decode(value) AS value, count(*) AS copies, min(ts) AS first_seen, max(ts) AS last_seen
FROM distinct_messages GROUP BY value HAVING count(*) >= 2
