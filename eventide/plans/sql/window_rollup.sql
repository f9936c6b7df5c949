-- Section window reports over 10-second windows: the same as merging sub-section reports.
SELECT section,
       make_timestamptz((epoch_us(start_ts) // 10000000) * 10000000) AS window_start,
       make_timestamptz((epoch_us(start_ts) // 10000000 + 1) * 10000000) AS window_end,
       list(event_id ORDER BY arrival_ts, seq) AS event_ids,
       count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
