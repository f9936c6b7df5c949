-- A section report and a topic report per one-minute window.
SELECT 'section' AS report,
       make_timestamptz((epoch_us(start_ts) // 60000000) * 60000000) AS window_start,
       section, sub_section, CAST(NULL AS VARCHAR) AS topic,
       count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'topic' AS report,
       make_timestamptz((epoch_us(start_ts) // 60000000) * 60000000) AS window_start,
       CAST(NULL AS VARCHAR) AS section, CAST(NULL AS VARCHAR) AS sub_section, topic,
       count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM page_views
GROUP BY 1, 2, 3, 4, 5
