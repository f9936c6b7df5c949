-- 10-second windows per section holding at least two views.
SELECT make_timestamptz(epoch_us(start_ts) // 10000000 * 10000000) AS window_start,
       make_timestamptz(epoch_us(start_ts) // 10000000 * 10000000 + 10000000) AS window_end,
       section, count(*) AS views, sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views GROUP BY 1, 2, 3 HAVING count(*) >= 2
