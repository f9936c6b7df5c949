-- Speed > 65, the very next row a brake > 5, then any later speed < 60, all within 10 ms.
WITH o AS (
  SELECT *, CASE WHEN kind = 'speed' THEN 0 ELSE 1 END AS rnk FROM vehicle_readings
), n AS (
  SELECT *, lead(reading_id) OVER w AS nid, lead(kind) OVER w AS nkind, lead(reading) OVER w AS nreading,
         lead(ts_ms) OVER w AS nts, lead(rnk) OVER w AS nrnk
  FROM o WINDOW w AS (PARTITION BY device_id ORDER BY ts_ms, rnk, reading_id)
)
SELECT a.device_id, a.reading_id AS speed_id, a.nid AS brake_id, c.reading_id AS slow_id,
       a.ts_ms AS speed_ts_ms, a.nts AS brake_ts_ms, c.ts_ms AS slow_ts_ms
FROM n a JOIN o c ON a.device_id = c.device_id
WHERE a.kind = 'speed' AND a.reading > 65 AND a.nkind = 'brake' AND a.nreading > 5
  AND c.kind = 'speed' AND c.reading < 60
  AND (c.ts_ms, c.rnk, c.reading_id) > (a.nts, a.nrnk, a.nid)
  AND c.ts_ms - a.ts_ms < 10
