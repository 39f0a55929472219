-- The product master after all updates, with what happened to each row.
WITH changes AS (
    SELECT
        product_id,
        arg_max(COLUMNS('product_name|category|unit_cost|unit_price'), (effective_date, update_id))
    FROM product_updates
    GROUP BY product_id
),
merged AS (
    SELECT
        product_id,
        coalesce(changes.product_name, products.product_name) AS product_name,
        coalesce(changes.category, products.category) AS category,
        coalesce(changes.unit_cost, products.unit_cost) AS unit_cost,
        coalesce(changes.unit_price, products.unit_price) AS unit_price
    FROM products FULL JOIN changes USING (product_id)
)
SELECT *, 'unchanged' AS outcome FROM (FROM merged INTERSECT FROM products)
UNION ALL
SELECT *, if(product_id IN (SELECT product_id FROM products), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM products)
