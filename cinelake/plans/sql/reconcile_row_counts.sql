, bad_text AS (
    SELECT source, count(*) AS quarantined FROM (
        SELECT 'movies' AS source, text, string_split(text, '::') AS p, 3 AS expected FROM movie_text
        UNION ALL SELECT 'users', text, string_split(text, '::'),
               CASE WHEN suffix(file_name, '_v2.dat') THEN 6 ELSE 5 END FROM user_text
        UNION ALL SELECT 'tags', text, string_split(text, '::'), 4 FROM tag_text
    ) c
    WHERE text <> '' AND (
        len(p) <> expected
        OR (source = 'movies' AND NOT coalesce(regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL, false))
        OR (source = 'users' AND NOT (
               coalesce(regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL, false)
           AND coalesce(regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL, false)
           AND coalesce(regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS INTEGER) IS NOT NULL, false)))
        OR (source = 'tags' AND NOT (
               coalesce(regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS INTEGER) IS NOT NULL, false)
           AND coalesce(regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS INTEGER) IS NOT NULL, false)
           AND coalesce(regexp_full_match(p[4], '-?[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL, false)))
    )
    GROUP BY source
),
messages AS (
    SELECT topic, "partition", "offset",
           regexp_replace(regexp_replace(decode(value), '\n$', ''), '\r$', '') AS v
    FROM rating_messages
),
bad_messages AS (
    SELECT count(DISTINCT (topic, "partition", "offset")) AS quarantined FROM messages
    WHERE v IS NULL OR v = '' OR len(string_split(v, '::')) <> 4
       OR NOT (
             coalesce(regexp_full_match(string_split(v, '::')[1], '-?[0-9]+') AND TRY_CAST(string_split(v, '::')[1] AS INTEGER) IS NOT NULL, false)
         AND coalesce(regexp_full_match(string_split(v, '::')[2], '-?[0-9]+') AND TRY_CAST(string_split(v, '::')[2] AS INTEGER) IS NOT NULL, false)
         AND coalesce(regexp_full_match(string_split(v, '::')[3], '-?[0-9]+') AND TRY_CAST(string_split(v, '::')[3] AS INTEGER) IS NOT NULL, false)
         AND coalesce(regexp_full_match(string_split(v, '::')[4], '-?[0-9]+') AND TRY_CAST(string_split(v, '::')[4] AS BIGINT) IS NOT NULL, false))
       OR TRY_CAST(string_split(v, '::')[3] AS INTEGER) NOT BETWEEN 1 AND 5
),
lines AS (
    SELECT 'movies' AS source, count(*) AS input_rows, count(*) FILTER (WHERE text = '') AS skipped_rows,
           count(*) FILTER (WHERE text <> '') AS silver_rows, count(DISTINCT (file_name, line_no)) AS distinct_inputs
    FROM movie_text
    UNION ALL
    SELECT 'users', count(*), count(*) FILTER (WHERE text = ''), count(*) FILTER (WHERE text <> ''), count(DISTINCT (file_name, line_no))
    FROM user_text
    UNION ALL
    SELECT 'tags', count(*), count(*) FILTER (WHERE text = ''), count(*) FILTER (WHERE text <> ''), count(DISTINCT (file_name, line_no))
    FROM tag_text
)
SELECT l.source, l.input_rows, l.skipped_rows, l.silver_rows, coalesce(b.quarantined, 0) AS quarantined_rows, l.distinct_inputs
FROM lines l LEFT JOIN bad_text b ON l.source = b.source
UNION ALL
SELECT 'ratings', count(*), 0, count(*), (SELECT quarantined FROM bad_messages), count(DISTINCT (topic, "partition", "offset"))
FROM rating_messages
