-- Partition (page_id div 2) mod 4 for four partitions.
SELECT seq, page_id, CAST(((page_id // 2) % 4 + 4) % 4 AS INTEGER) AS "partition"
FROM page_views
