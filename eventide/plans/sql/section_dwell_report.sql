-- Views and total dwell per section and sub-section.
SELECT section, sub_section, count(*) AS views, sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
