-- Front page (1), the next view on another page, and the first later view above 6 s, within 30 minutes.
WITH e AS (
  SELECT event_id, page_id, p."user".uuid AS uuid, epoch_ms(start_ts) AS ms, epoch_ms(end_ts) - epoch_ms(start_ts) AS d
  FROM page_views p
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, seq) = 1
), v AS (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ms, event_id) AS pos FROM e WHERE uuid IS NOT NULL
), m AS (
  SELECT a.event_id AS front_event_id, a.uuid, b.event_id AS next_event_id,
         arg_min(c.event_id, c.pos) AS read_event_id, arg_min(c.ms, c.pos) - a.ms AS elapsed_ms
  FROM v a JOIN v b ON b.uuid = a.uuid AND b.pos = a.pos + 1 AND b.page_id <> 1
           JOIN v c ON c.uuid = a.uuid AND c.pos > b.pos AND c.d > 6000
  WHERE a.page_id = 1 GROUP BY a.event_id, a.uuid, b.event_id, a.ms
)
SELECT * FROM m WHERE elapsed_ms < 1800000
