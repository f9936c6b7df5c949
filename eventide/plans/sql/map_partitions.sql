-- Device class of every view.
SELECT seq, device_type,
       CASE lower(trim(device_type)) WHEN 'mobile' THEN 'phone' WHEN 'tablet' THEN 'tablet'
            WHEN 'browser' THEN 'desktop' ELSE 'unknown' END AS device_class
FROM page_views
