SELECT t.movie_id, count(*) AS tags,
       count(*) FILTER (WHERE l.sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE l.sentiment = 'neutral') AS neutral,
       count(*) FILTER (WHERE l.sentiment = 'negative') AS negative,
       ((count(*) FILTER (WHERE l.sentiment = 'positive') - count(*) FILTER (WHERE l.sentiment = 'negative')) / count(*))::DOUBLE AS net_sentiment
FROM tags t JOIN tag_labels l ON t.file_name = l.file_name AND t.line_no = l.line_no
WHERE t.movie_id IS NOT NULL
GROUP BY t.movie_id
