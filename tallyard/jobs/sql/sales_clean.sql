-- The different raw rows with a positive quantity, once missing discounts are filled.
SELECT * REPLACE (${filled_discount} AS discount_pct) FROM sales_raw WHERE quantity > 0 GROUP BY ALL
