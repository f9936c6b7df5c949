-- Temperature and pressure readings of a machine in the same one-second window.
SELECT t.machine, make_timestamptz(epoch_us(t.ts) // 1000000 * 1000000) AS window_start,
       t.reading_id AS temp_reading_id, p.reading_id AS pressure_reading_id,
       t.value AS temperature, p.value AS pressure
FROM machine_readings t JOIN machine_readings p
  ON t.machine = p.machine AND epoch_us(t.ts) // 1000000 = epoch_us(p.ts) // 1000000
WHERE t.sensor_type = 'temperature' AND p.sensor_type = 'pressure'
