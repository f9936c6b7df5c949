-- Views starting at least five seconds before they arrived.
SELECT seq, event_id, start_ts <= arrival_ts - INTERVAL 5 SECOND AS stale FROM page_views
