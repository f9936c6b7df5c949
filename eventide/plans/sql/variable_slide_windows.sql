-- Each row joins the 10-second windows whose starts are multiples of its own slide.
WITH r AS (
  SELECT v.*, coalesce(slide_ms, 10000) * 1000 AS d, epoch_us(start_ts) AS t FROM page_views v
),
w AS (
  SELECT r.*, (t // d) * d - unnest(range(0, 10000000 // d + 1)) * d AS ws
  FROM r
)
SELECT make_timestamptz(ws) AS window_start,
       make_timestamptz(ws + 10000000) AS window_end,
       section, sub_section,
       list(event_id ORDER BY arrival_ts, seq) AS event_ids,
       count(*) AS views,
       sum(epoch_ms(end_ts) - epoch_ms(start_ts)) AS total_dwell_ms
FROM w
WHERE ws > t - 10000000 AND ws <= t
GROUP BY ALL
