-- Total dwell per section with its greatest sub-section in code-point order.
SELECT section, max(sub_section) AS last_sub_section,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY section
