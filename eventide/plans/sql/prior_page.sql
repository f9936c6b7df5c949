-- Each reader's previous page in (start_ts, event_id, seq) order, 0 for the first.
SELECT v."user".uuid AS uuid, seq, start_ts AS access_ts, page_id,
       lag(page_id, 1, 0) OVER (PARTITION BY v."user".uuid ORDER BY start_ts, event_id, seq) AS prior_page_id
FROM page_views v
