-- 10-second window report per (section, sub_section) when the replay arrives in one batch (no row is late).
SELECT make_timestamptz(epoch_us(start_ts) // 10000000 * 10000000) AS window_start,
       make_timestamptz(epoch_us(start_ts) // 10000000 * 10000000 + 10000000) AS window_end,
       section, sub_section, list(event_id ORDER BY arrival_ts, seq) AS event_ids, count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views GROUP BY ALL
