-- All views by topic ascending, nulls first.
SELECT seq, event_id, topic FROM page_views ORDER BY topic ASC NULLS FIRST
