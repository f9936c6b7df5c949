-- The ten pages that most readers open right after each page.
WITH v AS (
  SELECT p."user".uuid AS uuid, page_id AS next_page_id,
         lag(page_id) OVER (PARTITION BY p."user".uuid ORDER BY start_ts, event_id, seq) AS page_id
  FROM page_views p WHERE p."user".uuid IS NOT NULL
), s AS (
  SELECT page_id, next_page_id, count(DISTINCT uuid) AS readers, count(*) AS steps
  FROM v WHERE page_id <> next_page_id GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY readers DESC, steps DESC, next_page_id) AS rank FROM s
)
SELECT page_id, rank, next_page_id, readers, steps FROM r WHERE rank <= 10
