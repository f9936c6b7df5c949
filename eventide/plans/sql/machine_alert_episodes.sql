-- Longest runs of neighbouring ALERT readings per machine and sensor type.
WITH r AS (SELECT DISTINCT * FROM machine_readings WHERE value IS NOT NULL),
s AS (
  SELECT r.*, coalesce(r.value < a.threshold, false) AS alert
  FROM r ASOF LEFT JOIN alert_rules a ON r.sensor_type = a.sensor_type AND r.ts >= a.valid_from
), n AS (
  SELECT *, sum(CASE WHEN alert THEN 0 ELSE 1 END) OVER (
    PARTITION BY machine, sensor_type ORDER BY ts, reading_id ROWS UNBOUNDED PRECEDING) AS calm
  FROM s
)
SELECT first(reading_id ORDER BY ts, reading_id) AS first_reading_id, machine, sensor_type,
       min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, min(value) AS lowest_value
FROM n WHERE alert GROUP BY machine, sensor_type, calm
