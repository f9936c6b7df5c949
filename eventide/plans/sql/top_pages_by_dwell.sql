-- Ten pages with the most dwell per UTC day, ties broken by page id.
WITH t AS (
  SELECT CAST(start_ts AT TIME ZONE 'UTC' AS DATE) AS day, page_id, count(*) AS views,
         sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
  FROM page_views GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY total_dwell_ms DESC NULLS LAST, page_id) AS rank FROM t
)
SELECT day, CAST(rank AS INTEGER) AS rank, page_id, views, total_dwell_ms FROM r WHERE rank <= 10
