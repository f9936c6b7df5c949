-- Bag difference of even minus odd feeds' page projections.
SELECT page_id, section, sub_section, topic FROM page_views WHERE feed_id % 2 = 0
EXCEPT ALL
SELECT page_id, section, sub_section, topic FROM page_views WHERE feed_id % 2 = 1
