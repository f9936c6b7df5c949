-- Gap sessions (more than 5 s) per subscriber.
WITH v AS (
  SELECT p."user".subscriber_id AS sid, event_id, seq, start_ts, end_ts
  FROM page_views p
  WHERE p."user".subscriber_id IS NOT NULL AND p."user".subscriber_id <> ''
), f AS (
  SELECT *, CASE WHEN lag(start_ts) OVER w IS NULL
                   OR epoch_us(start_ts) - epoch_us(lag(start_ts) OVER w) > 5000000 THEN 1 ELSE 0 END AS nf
  FROM v WINDOW w AS (PARTITION BY sid ORDER BY start_ts, seq)
), s AS (
  SELECT *, sum(nf) OVER (PARTITION BY sid ORDER BY start_ts, seq) AS sn FROM f
)
SELECT sid AS subscriber_id, min(start_ts) AS session_start,
       make_timestamptz(epoch_us(max(start_ts)) + 5000000) AS session_end,
       (epoch_us(max(start_ts)) + 5000000 - epoch_us(min(start_ts))) // 1000 AS length_ms,
       list(event_id ORDER BY start_ts, seq) AS event_ids,
       count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM s GROUP BY sid, sn
