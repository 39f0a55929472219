-- The different feed lines with a positive quantity, once missing discounts are filled.
SELECT DISTINCT * EXCLUDE (delivery_id, received_at) REPLACE (${filled_discount} AS discount_pct)
FROM sales_feed
WHERE quantity > 0
