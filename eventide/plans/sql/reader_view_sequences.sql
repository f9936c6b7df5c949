-- Each reader's pages in (start_ts, event_id, seq) order.
SELECT v."user".uuid AS uuid, count(*) AS views,
       list(page_id ORDER BY start_ts, event_id, seq) AS page_ids
FROM page_views v
GROUP BY 1
