-- Final per (page, section, topic) views and dwell after the whole stream.
SELECT page_id, section, topic, count(*) AS views, sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views GROUP BY ALL
