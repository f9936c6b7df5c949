-- Median and 95th percentile of dwell in each subscriber gap session (more than 5 s).
WITH v AS (
  SELECT p."user".subscriber_id AS sid, seq, start_ts, epoch_ms(end_ts) - epoch_ms(start_ts) AS d
  FROM page_views p WHERE p."user".subscriber_id <> ''
), f AS (
  SELECT *, CASE WHEN epoch_us(start_ts) - epoch_us(lag(start_ts) OVER w) <= 5000000 THEN 0 ELSE 1 END AS nf
  FROM v WINDOW w AS (PARTITION BY sid ORDER BY start_ts, seq)
), s AS (
  SELECT *, sum(nf) OVER (PARTITION BY sid ORDER BY start_ts, seq ROWS UNBOUNDED PRECEDING) AS sn FROM f
), g AS (
  SELECT sid, min(start_ts) AS session_start, count(*) AS views, count(d) AS n,
         list_sort(list(d) FILTER (d IS NOT NULL)) AS ds
  FROM s GROUP BY sid, sn
)
SELECT sid AS subscriber_id, session_start, views, n AS timed_views,
       ds[(n + 1) // 2] AS p50_ms, ds[(95 * n + 99) // 100] AS p95_ms
FROM g
