-- Views and readers per host of the referrer and section.
WITH r AS (SELECT trim(lower(referrer), ' ') AS t, section, p."user".uuid AS uuid FROM page_views p),
h AS (
  SELECT CASE WHEN t LIKE 'http://%' OR t LIKE 'https://%'
              THEN regexp_replace(list_last(string_split(regexp_extract(t, '//([^/?#]*)', 1), '@')), ':[0-9]*$', '')
              ELSE t END AS host, section, uuid
  FROM r
)
SELECT nullif(host, '') AS referrer_host, section, count(*) AS views, count(DISTINCT uuid) AS readers
FROM h GROUP BY ALL
