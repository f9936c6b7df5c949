-- Topic records keyed by reader address with the 13-field line and partition.
SELECT v."user".ip_address AS key,
       concat_ws('|', coalesce(CAST(event_id AS VARCHAR), ''), coalesce(CAST(page_id AS VARCHAR), ''),
                 coalesce(referrer, ''), coalesce(section, ''), coalesce(sub_section, ''), coalesce(topic, ''),
                 coalesce(array_to_string(keywords, ':'), ''),
                 coalesce(strftime(start_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M%S'), ''),
                 coalesce(strftime(end_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M%S'), ''),
                 coalesce(device_type, ''), coalesce(v."user".uuid, ''),
                 coalesce(v."user".subscriber_id, ''), coalesce(v."user".ip_address, '')) AS value,
       CAST(CASE WHEN v."user".ip_address IS NULL OR strpos(substr(v."user".ip_address, 2), '.') = 0
                   OR NOT regexp_full_match(string_split(v."user".ip_address, '.')[-1], '[0-9]+') THEN 0
                 ELSE CAST(string_split(v."user".ip_address, '.')[-1] AS HUGEINT) % 4 END AS INTEGER) AS "partition"
FROM page_views v
