-- Views and dwell per 5-second tumbling window, all keys together.
SELECT make_timestamptz((epoch_us(start_ts) // 5000000) * 5000000) AS window_start,
       make_timestamptz((epoch_us(start_ts) // 5000000 + 1) * 5000000) AS window_end,
       count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
