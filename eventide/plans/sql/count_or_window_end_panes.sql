-- Panes of three views inside each 10-second window per section.
WITH n AS (
  SELECT section, make_timestamptz(epoch_us(start_ts) // 10000000 * 10000000) AS window_start,
         row_number() OVER (PARTITION BY section, epoch_us(start_ts) // 10000000
                            ORDER BY start_ts, arrival_ts, seq) AS rn,
         epoch_ms(end_ts) - epoch_ms(start_ts) AS d
  FROM page_views
)
SELECT section, window_start, CAST((rn - 1) // 3 + 1 AS BIGINT) AS pane_no, count(*) AS views,
       sum(d) AS total_dwell_ms
FROM n GROUP BY 1, 2, 3
