-- Panes per reader: closed at three views or a pause of at least 3 s before the next view.
WITH v AS (
  SELECT p."user".uuid AS uuid, start_ts, arrival_ts, seq, epoch_ms(end_ts) - epoch_ms(start_ts) AS d
  FROM page_views p
), f AS (
  SELECT *, CASE WHEN lag(start_ts) OVER w IS NULL
                   OR epoch_us(start_ts) - epoch_us(lag(start_ts) OVER w) >= 3000000 THEN 1 ELSE 0 END AS nf
  FROM v WINDOW w AS (PARTITION BY uuid ORDER BY start_ts, arrival_ts, seq)
), s AS (
  SELECT *, sum(nf) OVER (PARTITION BY uuid ORDER BY start_ts, arrival_ts, seq) AS sn FROM f
), p AS (
  SELECT *, (row_number() OVER (PARTITION BY uuid, sn ORDER BY start_ts, arrival_ts, seq) - 1) // 3 AS pis FROM s
), g AS (
  SELECT uuid, sn, pis, min(start_ts) AS first_start, count(*) AS views, sum(d) AS total_dwell_ms
  FROM p GROUP BY uuid, sn, pis
)
SELECT uuid, CAST(row_number() OVER (PARTITION BY uuid ORDER BY sn, pis) AS BIGINT) AS pane_no,
       first_start, views, total_dwell_ms
FROM g
