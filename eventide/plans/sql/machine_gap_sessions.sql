-- Gap sessions (more than 10 min) per machine.
WITH f AS (
  SELECT machine, ts, value,
         CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 600000000 THEN 1 ELSE 0 END AS nf
  FROM machine_readings WINDOW w AS (PARTITION BY machine ORDER BY ts)
), s AS (
  SELECT *, sum(nf) OVER (PARTITION BY machine ORDER BY ts) AS sn FROM f
)
SELECT machine, min(ts) AS session_start, make_timestamptz(epoch_us(max(ts)) + 600000000) AS session_end,
       count(*) AS readings, sum(value) AS value_sum
FROM s GROUP BY machine, sn
