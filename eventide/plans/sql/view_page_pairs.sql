-- Views joined to every article row of their page.
SELECT v.seq, v.event_id, v.page_id, v.section, v.sub_section, a.author, a.url, a.title, a.revised_ts
FROM page_views v JOIN articles a ON v.page_id = a.page_id
