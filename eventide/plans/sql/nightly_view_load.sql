-- Lines, rejected, repeated and loaded views per feed file; the first valid line of an event is loaded.
WITH f AS (SELECT file_name, line_no, string_split(line, '|') AS f FROM feed_lines),
c AS (
  SELECT file_name, line_no,
         CASE WHEN len(f) >= 13 AND regexp_full_match(f[8], '[0-9]{14}') AND regexp_full_match(f[9], '[0-9]{14}')
                   AND try_strptime(f[8], '%Y%m%d%H%M%S') IS NOT NULL AND try_strptime(f[9], '%Y%m%d%H%M%S') IS NOT NULL
                   AND regexp_full_match(f[1], '[0-9]+') AND regexp_full_match(f[2], '[0-9]+')
                   AND TRY_CAST(f[2] AS bigint) IS NOT NULL
              THEN TRY_CAST(f[1] AS bigint) END AS event_id,
         TRY_CAST(f[2] AS bigint) AS page_id
  FROM f
), n AS (
  SELECT *, event_id IS NOT NULL
            AND row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) = 1 AS loaded
  FROM c
)
SELECT file_name, count(*) AS lines, count(*) FILTER (event_id IS NULL) AS rejected,
       count(*) FILTER (event_id IS NOT NULL AND NOT loaded) AS repeated, count(*) FILTER (loaded) AS loaded,
       count(*) FILTER (loaded AND page_id NOT IN (SELECT page_id FROM articles)) AS unknown_pages
FROM n GROUP BY file_name
