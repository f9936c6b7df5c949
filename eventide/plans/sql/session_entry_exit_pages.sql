-- First and last page of each subscriber gap session (more than 5 s).
WITH v AS (
  SELECT p."user".subscriber_id AS sid, event_id, seq, page_id, start_ts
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
       first(page_id ORDER BY start_ts, event_id, seq) AS entry_page,
       first(page_id ORDER BY start_ts DESC, event_id DESC, seq DESC) AS exit_page,
       count(*) AS views
FROM s GROUP BY sid, sn
