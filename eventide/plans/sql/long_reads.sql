-- Views read for more than 6000 ms.
SELECT seq, event_id, page_id, section, sub_section, epoch_ms(end_ts) - epoch_ms(start_ts) AS dwell_ms
FROM page_views
WHERE epoch_ms(end_ts) - epoch_ms(start_ts) > 6000
