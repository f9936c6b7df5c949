-- Window report on arrival_ts: 5-second tumbling windows per (section, sub_section).
SELECT make_timestamptz((epoch_us(arrival_ts) // 5000000) * 5000000) AS window_start,
       make_timestamptz((epoch_us(arrival_ts) // 5000000 + 1) * 5000000) AS window_end,
       section, sub_section,
       list(event_id ORDER BY arrival_ts, seq) AS event_ids,
       count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
