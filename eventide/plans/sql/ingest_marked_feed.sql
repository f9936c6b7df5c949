-- 13 fields data, 14 flagged data, 3 fields bare marker (flag 'W').
WITH f AS (
  SELECT file_name, line_no, string_split(line, '|') AS p FROM feed_lines
), t AS (
  SELECT *, len(p) AS n,
         CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS eid,
         CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(p[2], '[0-9]{14}') THEN try_strptime(p[2], '%Y%m%d%H%M%S') END AS mt,
         CASE WHEN regexp_full_match(p[8], '[0-9]{14}') THEN try_strptime(p[8], '%Y%m%d%H%M%S') END AS st,
         CASE WHEN regexp_full_match(p[9], '[0-9]{14}') THEN try_strptime(p[9], '%Y%m%d%H%M%S') END AS et
  FROM f
)
SELECT file_name, line_no, eid AS event_id,
       timezone('UTC', CASE WHEN n = 3 THEN mt ELSE st END) AS start_ts,
       timezone('UTC', CASE WHEN n = 3 THEN NULL ELSE et END) AS end_ts,
       CASE WHEN n = 3 THEN NULL ELSE pid END AS page_id,
       CASE WHEN n = 3 THEN NULL ELSE p[4] END AS section,
       CASE WHEN n = 3 THEN NULL ELSE p[5] END AS sub_section,
       n <> 3 AS is_data,
       CASE WHEN n = 14 THEN true WHEN n = 13 THEN false ELSE coalesce(p[3] = 'W', false) END AS is_marker
FROM t
WHERE eid IS NOT NULL AND (
  (n IN (13, 14) AND pid IS NOT NULL AND st IS NOT NULL AND et IS NOT NULL) OR (n = 3 AND mt IS NOT NULL))
