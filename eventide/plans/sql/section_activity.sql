-- Earliest start, latest end and total dwell per section and sub-section.
SELECT section, sub_section, min(start_ts) AS first_start, max(end_ts) AS last_end,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY ALL
