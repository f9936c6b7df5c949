-- Window firings per source and hour: the on-time firing, then one per late row in arrival order.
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
), d AS (
  SELECT feed_id, window_start, status, arrival_ts, seq, epoch_ms(end_ts) - epoch_ms(start_ts) AS dwell FROM l
), ot AS (
  SELECT feed_id, window_start, count(*) AS n, count(dwell) AS nn, sum(dwell) AS s
  FROM d WHERE status = 'on_time' GROUP BY 1, 2
), lr AS (
  SELECT feed_id, window_start,
         count(*) OVER w AS k, count(dwell) OVER w AS knn, coalesce(sum(dwell) OVER w, 0) AS ks
  FROM d WHERE status = 'late'
  WINDOW w AS (PARTITION BY feed_id, window_start ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING)
)
SELECT feed_id, window_start, CAST(1 AS BIGINT) AS emission_no, n AS views,
       CASE WHEN nn > 0 THEN s END AS total_dwell_ms
FROM ot
UNION ALL
SELECT lr.feed_id, lr.window_start, CAST(CASE WHEN ot.n IS NULL THEN 0 ELSE 1 END + lr.k AS BIGINT),
       coalesce(ot.n, 0) + lr.k,
       CASE WHEN coalesce(ot.nn, 0) + lr.knn > 0 THEN coalesce(ot.s, 0) + lr.ks END
FROM lr LEFT JOIN ot ON lr.feed_id = ot.feed_id AND lr.window_start = ot.window_start
