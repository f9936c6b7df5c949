-- Hourly readings, alerts and rule-less readings per machine.
WITH r AS (
  SELECT m.rid, m.machine, m.ts, m.value, arg_max(a.threshold, a.valid_from) AS threshold, count(a.rule_id) AS n
  FROM (SELECT *, row_number() OVER () AS rid FROM machine_readings) m
  LEFT JOIN alert_rules a ON a.sensor_type = m.sensor_type AND a.valid_from <= m.ts
  GROUP BY m.rid, m.machine, m.ts, m.value
)
SELECT machine, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS window_start,
       count(*) AS readings,
       count(*) FILTER (WHERE n > 0 AND value < threshold) AS alerts,
       count(*) FILTER (WHERE n = 0) AS norule
FROM r GROUP BY 1, 2
