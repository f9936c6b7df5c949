-- Readings checked against the latest rule of their type, as the keyed-state job does in one batch.
WITH r AS (
  SELECT m.reading_id, m.machine, m.sensor_type, m.value,
         arg_max(a.rule_id, a.valid_from) AS rule_id, arg_max(a.threshold, a.valid_from) AS threshold,
         count(a.rule_id) AS n, min(m.ts) AS ts
  FROM (SELECT *, row_number() OVER () AS rid FROM machine_readings) m
  LEFT JOIN alert_rules a ON a.sensor_type = m.sensor_type AND a.valid_from <= m.ts
  GROUP BY m.rid, m.reading_id, m.machine, m.sensor_type, m.value
)
SELECT reading_id, machine, sensor_type, value, rule_id, threshold,
       CASE WHEN n = 0 THEN 'NORULE' WHEN value IS NULL THEN NULL
            WHEN value < threshold THEN 'ALERT' ELSE 'NORMAL' END AS status
FROM r
