-- Distinct non-empty keywords.
SELECT DISTINCT k AS keyword
FROM (SELECT unnest(keywords) AS k FROM page_views)
WHERE k IS NOT NULL AND k <> ''
