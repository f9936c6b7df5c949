-- Feed 0 x feed 1 pairs per section and sub-section in 30 s windows of end time.
WITH v AS (SELECT * FROM page_views WHERE end_ts IS NOT NULL)
SELECT l.section, l.sub_section, count(*) AS pairs,
       sum(epoch_ms(r.end_ts) - epoch_ms(r.start_ts)) AS right_dwell_ms
FROM v l JOIN v r
  ON l.section = r.section AND l.sub_section = r.sub_section
 AND epoch_us(l.end_ts) // 30000000 = epoch_us(r.end_ts) // 30000000
WHERE l.feed_id = 0 AND r.feed_id = 1
GROUP BY 1, 2
