-- Bag union of even and odd feeds' page projections.
SELECT page_id, section, sub_section, topic FROM page_views WHERE feed_id % 2 = 0
UNION ALL
SELECT page_id, section, sub_section, topic FROM page_views WHERE feed_id % 2 = 1
