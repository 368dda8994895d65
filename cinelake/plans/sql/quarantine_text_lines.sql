, checked AS (
    SELECT 'movies' AS source, file_name, line_no, text,
           string_split(text, '::') AS p, 3 AS expected,
           [1] AS int_fields, CAST([] AS INTEGER[]) AS long_fields
    FROM movie_text
    UNION ALL
    SELECT 'users', file_name, line_no, text, string_split(text, '::'),
           CASE WHEN suffix(file_name, '_v2.dat') THEN 6 ELSE 5 END, [1, 3, 4], CAST([] AS INTEGER[])
    FROM user_text
    UNION ALL
    SELECT 'tags', file_name, line_no, text, string_split(text, '::'), 4, [1, 2], [4]
    FROM tag_text
),
judged AS (
    SELECT source, file_name, line_no, text AS line,
           CASE
             WHEN len(p) <> expected THEN 'field_count'
             WHEN NOT list_bool_and(list_transform(int_fields,
                    lambda i: coalesce(regexp_full_match(p[i], '-?[0-9]+') AND TRY_CAST(p[i] AS INTEGER) IS NOT NULL, false)))
               THEN 'bad_number'
             WHEN len(long_fields) > 0 AND NOT list_bool_and(list_transform(long_fields,
                    lambda i: coalesce(regexp_full_match(p[i], '-?[0-9]+') AND TRY_CAST(p[i] AS BIGINT) IS NOT NULL, false)))
               THEN 'bad_number'
           END AS reason
    FROM checked WHERE text <> ''
)
SELECT source, file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL
