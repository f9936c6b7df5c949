-- Addresses with more than 5 hits in a 5-second window sliding every 2 seconds.
WITH w AS (
  SELECT v."user".ip_address AS ip_address, (epoch_us(start_ts) // 2000000 - k) * 2000000 AS ws,
         epoch_us(start_ts) AS t
  FROM page_views v, range(0, 3) r(k)
  WHERE v."user".ip_address IS NOT NULL
)
SELECT ip_address,
       make_timestamptz(ws) AS window_start,
       make_timestamptz(ws + 5000000) AS window_end,
       count(*) AS hits
FROM w
WHERE ws + 5000000 > t
GROUP BY ALL
HAVING count(*) > 5
