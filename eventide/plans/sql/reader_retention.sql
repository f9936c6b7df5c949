-- Readers by first day, and how many of them have a view on each later day.
WITH d AS (SELECT DISTINCT p."user".uuid AS uuid, CAST(start_ts AT TIME ZONE 'UTC' AS date) AS day
           FROM page_views p WHERE p."user".uuid IS NOT NULL),
f AS (SELECT uuid, min(day) AS cohort_day FROM d GROUP BY uuid),
c AS (SELECT cohort_day, count(*) AS cohort_readers FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS int) AS day_no, cohort_readers, count(*) AS active_readers
FROM d JOIN f USING (uuid) JOIN c USING (cohort_day) GROUP BY ALL
