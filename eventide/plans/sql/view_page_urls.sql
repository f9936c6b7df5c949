-- View sub-section and topic with the article URL, one row per joined pair.
SELECT v.sub_section, v.topic, a.url
FROM page_views v JOIN articles a ON v.page_id = a.page_id
