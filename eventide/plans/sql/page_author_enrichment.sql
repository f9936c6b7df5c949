-- Each view with the author of its page's latest revision.
WITH latest AS (
  SELECT page_id, arg_max_null(author, revised_ts) AS author FROM articles GROUP BY page_id
)
SELECT v.seq, v.event_id, v.page_id, l.author
FROM page_views v LEFT JOIN latest l ON v.page_id = l.page_id
