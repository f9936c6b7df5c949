-- Each view on time, late or dropped for its hour window (delay 10 min, lateness 30 min).
WITH p AS (
  SELECT v.*,
         epoch_us(max(start_ts) OVER (PARTITION BY feed_id ORDER BY arrival_ts, seq
                                      GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 600000000 AS prog,
         epoch_us(start_ts) // 3600000000 * 3600000000 AS ws
  FROM page_views v
), l AS (
  SELECT p.*, make_timestamptz(ws) AS window_start,
         CASE WHEN prog >= ws + 3600000000 - 1000 + 1800000000 THEN 'dropped'
              WHEN prog >= ws + 3600000000 - 1000 THEN 'late'
              ELSE 'on_time' END AS status
  FROM p
)
SELECT seq, event_id, feed_id, window_start, status FROM l
