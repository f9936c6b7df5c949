-- One-day tumbling windows of start_ts per (section, sub_section); ids in arrival order.
SELECT make_timestamptz((epoch_us(start_ts) // 86400000000) * 86400000000) AS window_start,
       make_timestamptz((epoch_us(start_ts) // 86400000000 + 1) * 86400000000) AS window_end,
       section, sub_section,
       list(event_id ORDER BY arrival_ts, seq) AS event_ids,
       count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
