-- Two projections of the feed joined on event id within 100 ms windows.
SELECT l.event_id, l.page_id, l.section, r.sub_section, r.topic, l.start_ts, r.end_ts
FROM page_views l JOIN page_views r
  ON l.event_id = r.event_id AND epoch_us(l.start_ts) // 100000 = epoch_us(r.start_ts) // 100000
