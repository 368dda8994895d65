SELECT 'movies' AS source, file_name, line_no, line FROM movie_lines
UNION ALL SELECT 'users', file_name, line_no, line FROM member_lines
UNION ALL SELECT 'tags', file_name, line_no, line FROM tag_lines
