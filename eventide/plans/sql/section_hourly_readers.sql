-- Distinct readers and views per section and hour of start time.
SELECT date_trunc('hour', start_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, section,
       count(DISTINCT p."user".uuid) AS readers, count(*) AS views
FROM page_views p GROUP BY 1, 2
