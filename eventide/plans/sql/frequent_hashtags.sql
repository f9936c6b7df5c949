-- Hourly tag counts above 1.
WITH f AS (SELECT string_split(line, ',') AS p FROM tag_posts)
SELECT substr(p[1], 1, 10) AS hour, lower(p[2]) AS tag, count(*) AS n
FROM f WHERE len(p) >= 2 GROUP BY ALL HAVING count(*) > 1
