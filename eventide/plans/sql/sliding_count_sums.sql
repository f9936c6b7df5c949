-- At every second view per section, the dwell of the last three views.
WITH n AS (
  SELECT section, row_number() OVER (PARTITION BY section ORDER BY arrival_ts, seq) AS rn,
         epoch_ms(end_ts) - epoch_ms(start_ts) AS d
  FROM page_views
), s AS (
  SELECT section, rn, sum(d) OVER (PARTITION BY section ORDER BY rn ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS t
  FROM n
)
SELECT section, CAST(rn AS BIGINT) AS row_no, t AS total_dwell_ms FROM s WHERE rn % 2 = 0
