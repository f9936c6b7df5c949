-- Truncated mean of every two discount offers per item.
WITH n AS (
  SELECT item_id, pct, row_number() OVER (PARTITION BY item_id ORDER BY ts, discount_id) AS rn
  FROM item_discounts WHERE pct IS NOT NULL
)
SELECT item_id, CAST((rn - 1) // 2 + 1 AS BIGINT) AS pair_no, CAST(trunc(sum(pct) / 2) AS BIGINT) AS avg_pct
FROM n GROUP BY 1, 2 HAVING count(*) = 2
