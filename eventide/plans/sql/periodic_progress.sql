-- Progress set at every fifth row of a source to the maximum start so far.
WITH n AS (
  SELECT seq, feed_id, start_ts,
         (row_number() OVER (PARTITION BY feed_id ORDER BY arrival_ts, seq) - 1) // 5 AS blk
  FROM page_views
), b AS (
  SELECT feed_id, blk,
         max(max(start_ts)) OVER (PARTITION BY feed_id ORDER BY blk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS progress_ts
  FROM n GROUP BY feed_id, blk
)
SELECT n.seq, n.feed_id, b.progress_ts,
       b.progress_ts IS NULL OR epoch_us(b.progress_ts) < epoch_us(n.start_ts) // 60000000 * 60000000 + 60000000 - 1000 AS on_time
FROM n JOIN b USING (feed_id, blk)
