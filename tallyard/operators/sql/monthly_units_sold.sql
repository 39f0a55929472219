-- Units per product and month in the raw export; copies count, and bad quantities are 0.
SELECT
    product_id,
    strftime(${sale_day}, '%Y-%m') AS month,
    sum(if(quantity > 0, quantity, 0))::BIGINT AS sold
FROM sales_raw
WHERE product_id IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
