-- Views whose section starts with 'Po', case-sensitive.
SELECT seq, event_id, page_id, section, sub_section, topic
FROM page_views
WHERE section LIKE 'Po%'
