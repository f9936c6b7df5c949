-- Views of each article version between its revision and the page's next one.
WITH a AS (SELECT DISTINCT page_id, revised_ts, title, author FROM articles),
r AS (SELECT *, lead(revised_ts) OVER (PARTITION BY page_id ORDER BY revised_ts) AS replaced_ts FROM a),
v AS (
  SELECT page_id, start_ts, p."user".uuid AS uuid, epoch_ms(end_ts) - epoch_ms(start_ts) AS d FROM page_views p
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, seq) = 1
)
SELECT r.page_id, revised_ts, replaced_ts, title, author, count(v.page_id) AS views,
       count(DISTINCT uuid) AS readers, CAST(sum(d) AS bigint) AS total_dwell_ms
FROM r LEFT JOIN v ON v.page_id = r.page_id AND start_ts >= revised_ts AND (replaced_ts IS NULL OR start_ts < replaced_ts)
GROUP BY ALL
