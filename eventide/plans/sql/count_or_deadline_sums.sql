-- Panes per reader: at most three views, all starting before the opening view's start + 3 s.
WITH RECURSIVE r AS (
  SELECT p."user".uuid AS uuid, start_ts, epoch_us(start_ts) AS t,
         epoch_ms(end_ts) - epoch_ms(start_ts) AS d,
         row_number() OVER (PARTITION BY p."user".uuid ORDER BY start_ts, arrival_ts, seq) AS rn
  FROM page_views p
), s(uuid, rn, pane, open_t, k) AS (
  SELECT uuid, rn, 1, t, 1 FROM r WHERE rn = 1
  UNION ALL
  SELECT r.uuid, r.rn,
         CASE WHEN s.k < 3 AND r.t < s.open_t + 3000000 THEN s.pane ELSE s.pane + 1 END,
         CASE WHEN s.k < 3 AND r.t < s.open_t + 3000000 THEN s.open_t ELSE r.t END,
         CASE WHEN s.k < 3 AND r.t < s.open_t + 3000000 THEN s.k + 1 ELSE 1 END
  FROM s JOIN r ON r.uuid IS NOT DISTINCT FROM s.uuid AND r.rn = s.rn + 1
)
SELECT r.uuid, CAST(s.pane AS BIGINT) AS pane_no, min(r.start_ts) AS first_start, count(*) AS views,
       sum(r.d) AS total_dwell_ms
FROM r JOIN s ON r.uuid IS NOT DISTINCT FROM s.uuid AND r.rn = s.rn
GROUP BY 1, 2
