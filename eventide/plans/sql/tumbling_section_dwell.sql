-- Dwell per section over 3-second tumbling windows of start_ts.
SELECT section,
       make_timestamptz((epoch_us(start_ts) // 3000000) * 3000000) AS window_start,
       make_timestamptz((epoch_us(start_ts) // 3000000 + 1) * 3000000) AS window_end,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
