-- Feed counters over all rows.
SELECT count(*) AS rows,
       count(*) FILTER (WHERE end_ts IS NULL) AS null_end,
       count(*) FILTER (WHERE end_ts < start_ts) AS negative_dwell,
       count(*) FILTER (WHERE is_marker) AS markers,
       count(*) FILTER (WHERE lower(device_type) = 'mobile') AS mobile
FROM page_views
