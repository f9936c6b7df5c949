-- Rows minus (section, sub_section) groups.
SELECT CAST(count(*) - count(DISTINCT (section, sub_section)) AS BIGINT) AS merges
FROM page_views
