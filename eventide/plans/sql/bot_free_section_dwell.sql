-- Dwell per section and sub-section without views from flagged addresses.
WITH w AS (
  SELECT v."user".ip_address AS ip_address, (epoch_us(start_ts) // 2000000 - k) * 2000000 AS ws,
         epoch_us(start_ts) AS t
  FROM page_views v, range(0, 3) r(k)
  WHERE v."user".ip_address IS NOT NULL
),
bots AS (
  SELECT DISTINCT ip_address FROM w WHERE ws + 5000000 > t
  GROUP BY ip_address, ws HAVING count(*) > 5
)
SELECT section, sub_section, count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views v
WHERE v."user".ip_address IS NULL OR v."user".ip_address NOT IN (SELECT ip_address FROM bots)
GROUP BY ALL
