-- 13- or 14-field view lines; the 14th field, digits above 0, is the row's slide in ms.
WITH f AS (
  SELECT file_name, line_no, string_split(line, '|') AS p FROM feed_lines
), t AS (
  SELECT *, len(p) AS n,
         CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS eid,
         CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(p[8], '[0-9]{14}') THEN try_strptime(p[8], '%Y%m%d%H%M%S') END AS st,
         CASE WHEN regexp_full_match(p[9], '[0-9]{14}') THEN try_strptime(p[9], '%Y%m%d%H%M%S') END AS et,
         CASE WHEN len(p) = 14 AND regexp_full_match(p[14], '[0-9]+') THEN TRY_CAST(p[14] AS BIGINT) END AS sl
  FROM f
)
SELECT file_name, line_no, eid AS event_id, pid AS page_id, p[4] AS section, p[5] AS sub_section,
       timezone('UTC', st) AS start_ts, timezone('UTC', et) AS end_ts,
       CASE WHEN sl > 0 THEN sl END AS slide_ms
FROM t
WHERE n IN (13, 14) AND eid IS NOT NULL AND pid IS NOT NULL AND st IS NOT NULL AND et IS NOT NULL
