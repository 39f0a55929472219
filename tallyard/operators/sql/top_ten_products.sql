-- The ten products with the highest revenue.
SELECT product_name, category, units_sold, revenue
FROM ${ranked_products}
WHERE row_no <= 10
ORDER BY row_no
