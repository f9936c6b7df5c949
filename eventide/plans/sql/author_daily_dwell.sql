-- Views and dwell per UTC day and latest author.
WITH latest AS (
  SELECT page_id, arg_max_null(author, revised_ts) AS author FROM articles GROUP BY page_id
)
SELECT CAST(v.start_ts AT TIME ZONE 'UTC' AS DATE) AS day, l.author, count(*) AS views,
       sum(epoch_ms(v.end_ts) - epoch_ms(v.start_ts)) AS total_dwell_ms
FROM page_views v LEFT JOIN latest l ON v.page_id = l.page_id
GROUP BY ALL
