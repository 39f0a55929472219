-- Lines with over twenty times the median quantity of a product that has ten lines or more.
SELECT transaction_id, product_id, quantity, median(quantity) OVER product AS median_quantity
FROM ${clean_lines}
WHERE product_id IS NOT NULL
WINDOW product AS (PARTITION BY product_id)
QUALIFY count(*) OVER product >= 10 AND quantity > 20 * median_quantity
