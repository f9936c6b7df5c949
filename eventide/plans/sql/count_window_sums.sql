-- Dwell of every complete run of three views per section in arrival order.
WITH n AS (
  SELECT section, row_number() OVER (PARTITION BY section ORDER BY arrival_ts, seq) AS rn,
         epoch_ms(end_ts) - epoch_ms(start_ts) AS d
  FROM page_views
)
SELECT section, CAST((rn - 1) // 3 + 1 AS BIGINT) AS window_no, sum(d) AS total_dwell_ms
FROM n GROUP BY 1, 2 HAVING count(*) = 3
