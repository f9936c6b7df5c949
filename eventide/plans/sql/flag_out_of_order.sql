-- Views older than some strictly earlier arrival of the same source.
SELECT seq, feed_id, event_id,
       coalesce(start_ts < max(start_ts) OVER (
         PARTITION BY feed_id ORDER BY arrival_ts, seq GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS out_of_order
FROM page_views
