-- One row per keyword item of every view, with its position.
SELECT seq, CAST(generate_subscripts(keywords, 1) - 1 AS BIGINT) AS position, unnest(keywords) AS keyword
FROM page_views WHERE keywords IS NOT NULL
