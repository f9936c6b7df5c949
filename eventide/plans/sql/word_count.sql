-- Occurrences of 'w_' || token over single-space splits of the lower-cased bodies.
SELECT 'w_' || t AS word, count(*) AS n
FROM (SELECT unnest(string_split(lower(body), ' ')) AS t FROM tag_posts WHERE body IS NOT NULL)
GROUP BY 1
