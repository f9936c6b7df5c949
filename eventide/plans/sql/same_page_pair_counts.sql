-- Pairs per page between even and odd feeds.
WITH a AS (SELECT page_id, count(*) AS a_views FROM page_views WHERE feed_id % 2 = 0 GROUP BY page_id),
     b AS (SELECT page_id, count(*) AS b_views FROM page_views WHERE feed_id % 2 = 1 GROUP BY page_id)
SELECT page_id, a_views, b_views, a_views * b_views AS pairs
FROM a JOIN b USING (page_id)
