, rows AS (
    SELECT CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS broker_date,
           epoch_us("timestamp") / 1000000.0 - r_ts::DOUBLE AS lag
    FROM (
        SELECT "timestamp",
               TRY_CAST(NULLIF(regexp_extract(string_split(decode(value), '::')[4], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS BIGINT) AS r_ts
        FROM rating_messages
    )
)
SELECT broker_date, count(*) AS messages, count(lag) AS timed, count(*) FILTER (WHERE lag > 3600) AS late,
       max(lag) AS max_lag_seconds
FROM rows GROUP BY broker_date
