-- The product and customer ids that are on at least one raw row in a hundred.
SELECT key_column, key_value, count(*) AS estimated_rows
FROM sales_raw UNPIVOT (key_value FOR key_column IN (product_id, customer_id))
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM sales_raw)
