-- Dwell per page, section and topic above 6000 ms.
SELECT page_id, section, topic, sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
HAVING sum(epoch_ms(end_ts) - epoch_ms(start_ts)) > 6000
