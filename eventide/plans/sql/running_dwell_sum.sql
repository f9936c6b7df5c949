-- Cumulative dwell per section in arrival order.
SELECT seq, section,
       sum(coalesce(epoch_ms(end_ts) - epoch_ms(start_ts), 0)) OVER (
         PARTITION BY section ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS running_dwell_ms
FROM page_views
