-- Latest revision per page with every text column lower-cased.
SELECT page_id,
       lower(arg_max_null(author, revised_ts)) AS author, lower(arg_max(url, revised_ts)) AS url,
       lower(arg_max(title, revised_ts)) AS title, lower(arg_max_null(content_type, revised_ts)) AS content_type,
       arg_max(publish_date, revised_ts) AS publish_date, lower(arg_max(section, revised_ts)) AS section,
       lower(arg_max(sub_section, revised_ts)) AS sub_section, lower(arg_max(topic, revised_ts)) AS topic,
       max(revised_ts) AS revised_ts
FROM articles GROUP BY page_id
