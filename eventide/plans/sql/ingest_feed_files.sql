-- Valid 13+-field view lines typed; empty fields stay empty strings.
WITH f AS (
  SELECT file_name, line_no, string_split(line, '|') AS p FROM feed_lines
), t AS (
  SELECT *, len(p) AS n,
         CASE WHEN regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS eid,
         CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS pid,
         CASE WHEN regexp_full_match(p[8], '[0-9]{14}') THEN try_strptime(p[8], '%Y%m%d%H%M%S') END AS st,
         CASE WHEN regexp_full_match(p[9], '[0-9]{14}') THEN try_strptime(p[9], '%Y%m%d%H%M%S') END AS et
  FROM f
)
SELECT file_name, line_no, eid AS event_id, pid AS page_id, p[3] AS referrer, p[4] AS section,
       p[5] AS sub_section, p[6] AS topic,
       CASE WHEN p[7] = '' THEN [''] WHEN rtrim(p[7], ':') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(rtrim(p[7], ':'), ':') END AS keywords,
       timezone('UTC', st) AS start_ts, timezone('UTC', et) AS end_ts,
       p[10] AS device_type, p[11] AS uuid, p[12] AS subscriber_id, p[13] AS ip_address
FROM t
WHERE n >= 13 AND eid IS NOT NULL AND pid IS NOT NULL AND st IS NOT NULL AND et IS NOT NULL
