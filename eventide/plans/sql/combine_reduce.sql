-- Views and dwell per section and sub-section from the example partial aggregate.
SELECT section, sub_section, count(*) AS views, sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
