-- Per event the row that arrived first, with trimmed lower-case section names.
SELECT event_id, seq, page_id, trim(lower(section), ' ') AS section, trim(lower(sub_section), ' ') AS sub_section,
       p."user".uuid AS uuid, start_ts, end_ts, epoch_ms(end_ts) - epoch_ms(start_ts) AS dwell_ms, arrival_ts
FROM page_views p
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts, seq) = 1
