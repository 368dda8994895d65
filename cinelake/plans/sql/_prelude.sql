-- Shared CTEs: raw tables typed as by the ingest jobs, then the rating fact.
-- Number rule: optional white space, sign, digits, optional fraction, white space.
WITH
movie_hex AS (
    SELECT file_name, line_no, hex(line) AS hx FROM movie_lines
),
movie_text AS (
    SELECT file_name, line_no,
           regexp_replace(
               array_to_string(list_transform(range(length(hx) // 2),
                   lambda k: chr(('0x' || substr(hx, 2 * k + 1, 2))::INTEGER)), ''),
               '\r$', '') AS text
    FROM movie_hex
),
movies_src AS (
    SELECT file_name, line_no,
           TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS movie_id,
           NULLIF(p[2], '') AS title,
           NULLIF(p[3], '') AS genres
    FROM (SELECT file_name, line_no, string_split(text, '::') AS p FROM movie_text WHERE text <> '')
),
movies AS (SELECT movie_id, title, genres FROM movies_src),
user_text AS (
    SELECT file_name, line_no, regexp_replace(decode(line), '\r$', '') AS text FROM member_lines
),
users_src AS (
    SELECT file_name, line_no,
           TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS user_id,
           NULLIF(p[2], '') AS gender,
           TRY_CAST(NULLIF(regexp_extract(p[3], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS age,
           TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS occupation,
           NULLIF(p[5], '') AS zip_code,
           NULLIF(p[6], '') AS country
    FROM (SELECT file_name, line_no, string_split(text, '::') AS p FROM user_text WHERE text <> '')
),
users AS (SELECT user_id, gender, age, occupation, zip_code FROM users_src),
ratings AS (
    SELECT TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS user_id,
           TRY_CAST(NULLIF(regexp_extract(p[2], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS movie_id,
           TRY_CAST(NULLIF(regexp_extract(p[3], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS rating,
           TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS BIGINT) AS "timestamp"
    FROM (SELECT string_split(decode(value), '::') AS p FROM rating_messages)
),
fact AS (
    SELECT r.user_id, r.movie_id, r.rating, r."timestamp"
    FROM ratings r
    JOIN movies m ON r.movie_id = m.movie_id
    JOIN users u ON r.user_id = u.user_id
    WHERE r."timestamp" IS NOT NULL
),
liked AS (
    SELECT *, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS liked FROM fact
),
movie_genres AS (
    SELECT movie_id, title, genres,
           list_filter(
               list_transform(string_split(coalesce(genres, ''), '|'),
                              lambda t: trim(t, ' ' || chr(9) || chr(13) || chr(10))),
               lambda t: t <> '') AS genres_list
    FROM movies
),
history AS (
    SELECT l.user_id, l.movie_id, l.rating, l."timestamp", l.liked, m.title, m.genres
    FROM liked l LEFT JOIN movies m ON l.movie_id = m.movie_id
),
history_genres AS (
    SELECT h.*, unnest(list_filter(
               list_transform(string_split(coalesce(h.genres, ''), '|'),
                              lambda t: trim(t, ' ' || chr(9) || chr(13) || chr(10))),
               lambda t: t <> '')) AS genre
    FROM history h
),
profiles AS (
    SELECT user_id,
           arg_min(gender, (file_name, line_no)) AS gender,
           arg_min(age, (file_name, line_no)) AS age,
           arg_min(occupation, (file_name, line_no)) AS occupation
    FROM users_src WHERE user_id IS NOT NULL GROUP BY user_id
),
tag_text AS (
    SELECT file_name, line_no, regexp_replace(decode(line), '\r$', '') AS text FROM tag_lines
),
tags AS (
    SELECT file_name, line_no,
           TRY_CAST(NULLIF(regexp_extract(p[1], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS user_id,
           TRY_CAST(NULLIF(regexp_extract(p[2], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS movie_id,
           NULLIF(p[3], '') AS tag,
           TRY_CAST(NULLIF(regexp_extract(p[4], '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS BIGINT) AS "timestamp"
    FROM (SELECT file_name, line_no, string_split(text, '::') AS p FROM tag_text WHERE text <> '')
)
