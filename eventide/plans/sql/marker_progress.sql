-- Progress from earlier marker views only; on time while below the minute window's last instant.
WITH p AS (
  SELECT seq, feed_id, start_ts,
         max(CASE WHEN is_marker THEN start_ts END) OVER (
           PARTITION BY feed_id ORDER BY arrival_ts, seq GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
         ) AS progress_ts
  FROM page_views
)
SELECT seq, feed_id, progress_ts,
       progress_ts IS NULL OR epoch_us(progress_ts) < epoch_us(start_ts) // 60000000 * 60000000 + 60000000 - 1000 AS on_time
FROM p
