-- Distinct (section, sub_section) pairs.
SELECT DISTINCT section, sub_section FROM page_views
