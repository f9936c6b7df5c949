-- Dwell per section over 15-second windows starting every 5 seconds.
WITH w AS (
  SELECT v.*, (epoch_us(start_ts) // 5000000 - k) * 5000000 AS ws
  FROM page_views v, range(0, 3) r(k)
)
SELECT section,
       make_timestamptz(ws) AS window_start,
       make_timestamptz(ws + 15000000) AS window_end,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM w
WHERE ws + 15000000 > epoch_us(start_ts)
GROUP BY ALL
