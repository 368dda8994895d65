, stripped AS (
    SELECT topic, "partition", "offset",
           regexp_replace(regexp_replace(decode(value), '\n$', ''), '\r$', '') AS value
    FROM rating_messages
),
judged AS (
    SELECT topic, "partition", "offset", value,
           CASE
             WHEN value IS NULL OR value = '' THEN 'null_value'
             WHEN len(string_split(value, '::')) <> 4 THEN 'field_count'
             WHEN NOT (
                 coalesce(regexp_full_match(string_split(value, '::')[1], '-?[0-9]+') AND TRY_CAST(string_split(value, '::')[1] AS INTEGER) IS NOT NULL, false)
             AND coalesce(regexp_full_match(string_split(value, '::')[2], '-?[0-9]+') AND TRY_CAST(string_split(value, '::')[2] AS INTEGER) IS NOT NULL, false)
             AND coalesce(regexp_full_match(string_split(value, '::')[3], '-?[0-9]+') AND TRY_CAST(string_split(value, '::')[3] AS INTEGER) IS NOT NULL, false)
             AND coalesce(regexp_full_match(string_split(value, '::')[4], '-?[0-9]+') AND TRY_CAST(string_split(value, '::')[4] AS BIGINT) IS NOT NULL, false))
               THEN 'bad_number'
             WHEN TRY_CAST(string_split(value, '::')[3] AS INTEGER) NOT BETWEEN 1 AND 5 THEN 'rating_range'
           END AS reason
    FROM stripped
)
SELECT topic, "partition", "offset", any_value(value) AS value, any_value(reason) AS reason
FROM judged WHERE reason IS NOT NULL
GROUP BY topic, "partition", "offset"
