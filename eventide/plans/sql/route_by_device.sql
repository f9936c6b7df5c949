-- Route 'm' for mobile in any case, 'b' otherwise.
SELECT seq, event_id, device_type,
       CASE WHEN lower(device_type) = 'mobile' THEN 'm' ELSE 'b' END AS route
FROM page_views
