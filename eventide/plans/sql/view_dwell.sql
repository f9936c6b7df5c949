-- Each view with its dwell in milliseconds.
SELECT seq, page_id, section, sub_section, topic, epoch_ms(end_ts) - epoch_ms(start_ts) AS dwell_ms
FROM page_views
