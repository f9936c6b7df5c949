-- Views per reader and client session id, split after more than 10 s of silence.
WITH v AS (
  SELECT p."user".uuid AS uuid, client_session, start_ts FROM page_views p WHERE client_session IS NOT NULL
), f AS (
  SELECT *, CASE WHEN lag(start_ts) OVER w IS NULL
                   OR epoch_us(start_ts) - epoch_us(lag(start_ts) OVER w) > 10000000 THEN 1 ELSE 0 END AS nf
  FROM v WINDOW w AS (PARTITION BY uuid, client_session ORDER BY start_ts)
), s AS (
  SELECT *, sum(nf) OVER (PARTITION BY uuid, client_session ORDER BY start_ts) AS sn FROM f
)
SELECT uuid, client_session, min(start_ts) AS first_start, max(start_ts) AS last_start, count(*) AS views
FROM s GROUP BY uuid, client_session, sn
