, days AS (
    SELECT l.sentiment, ((t."timestamp"::HUGEINT - (((t."timestamp"::HUGEINT % 86400) + 86400) % 86400)) // 86400) AS d
    FROM tags t JOIN tag_labels l ON t.file_name = l.file_name AND t.line_no = l.line_no
),
dated AS (
    SELECT sentiment, CASE WHEN d BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + CAST(d AS INTEGER) END AS dt FROM days
),
counts AS (
    SELECT CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month, sentiment, count(*) AS tags
    FROM dated WHERE dt IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, month, sentiment, tags, (tags / sum(tags) OVER (PARTITION BY year, month))::DOUBLE AS share FROM counts
