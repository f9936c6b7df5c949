-- Fixed thresholds: 45 for 'temperature', 450 for every other type.
SELECT reading_id, machine, sensor_type,
       CAST(CASE WHEN sensor_type = 'temperature' THEN 45 ELSE 450 END AS INTEGER) AS threshold,
       CASE WHEN value IS NULL THEN NULL
            WHEN value < CASE WHEN sensor_type = 'temperature' THEN 45 ELSE 450 END THEN 'ALERT'
            ELSE 'NORMAL' END AS status
FROM machine_readings
