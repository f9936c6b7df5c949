-- Temperature alert, at once a pressure alert, and the next temperature reading alerts too, within 30 minutes.
WITH r AS (
  SELECT m.reading_id, m.machine, m.sensor_type, m.ts, coalesce(m.value < arg_max(a.threshold, (a.valid_from, a.rule_id)), false) AS alert
  FROM (SELECT DISTINCT * FROM machine_readings WHERE value IS NOT NULL) m
  LEFT JOIN alert_rules a ON a.sensor_type = m.sensor_type AND a.valid_from <= m.ts
  GROUP BY m.reading_id, m.machine, m.sensor_type, m.ts, m.value
), n AS (
  SELECT *, row_number() OVER (PARTITION BY machine ORDER BY ts, reading_id) AS rn FROM r
), t AS (
  SELECT *, min(CASE WHEN sensor_type = 'temperature' THEN rn END)
              OVER (PARTITION BY machine ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_temperature
  FROM n
)
SELECT a.reading_id AS first_reading_id, a.machine, b.reading_id AS pressure_reading_id, c.reading_id AS last_reading_id,
       a.ts AS start_ts, c.ts AS warned_ts
FROM t a JOIN t b ON b.machine = a.machine AND b.rn = a.rn + 1 JOIN t c ON c.machine = a.machine AND c.rn = b.next_temperature
WHERE a.alert AND a.sensor_type = 'temperature' AND b.alert AND b.sensor_type = 'pressure' AND c.alert
  AND epoch_us(c.ts) - epoch_us(a.ts) < 1800000000
