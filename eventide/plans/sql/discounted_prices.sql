-- Prices pass through; discounts apply to the latest earlier non-null price of the item.
WITH e AS (
  SELECT 'price' AS kind, 0 AS rnk, price_id AS event_id, item_id, ts, price, CAST(NULL AS BIGINT) AS pct
  FROM item_prices
  UNION ALL
  SELECT 'discount', 1, discount_id, item_id, ts, CAST(NULL AS DOUBLE), pct FROM item_discounts
), l AS (
  SELECT *, last(CASE WHEN kind = 'price' THEN price END IGNORE NULLS) OVER (
           PARTITION BY item_id ORDER BY ts, rnk, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM e
)
SELECT kind, event_id, item_id, ts,
       CASE WHEN kind = 'price' THEN price
            WHEN pct IS NULL THEN NULL
            WHEN p IS NULL THEN 0.0
            WHEN p <= 0 THEN p
            ELSE p - p * pct / 100.0 END AS amount
FROM l
