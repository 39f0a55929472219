-- Each stretch of days over which a product's price and cost stayed the same.
WITH days AS (
    SELECT product_id, NULL::DATE AS valid_from FROM products
    UNION
    SELECT product_id, effective_date FROM product_updates
),
in_force AS (
    SELECT
        days.*,
        coalesce(
            arg_max(updates.unit_price, (effective_date, update_id)), max(products.unit_price)
        ) AS unit_price,
        coalesce(
            arg_max(updates.unit_cost, (effective_date, update_id)), max(products.unit_cost)
        ) AS unit_cost
    FROM days
    LEFT JOIN products USING (product_id)
    LEFT JOIN product_updates AS updates
        ON updates.product_id = days.product_id AND effective_date <= valid_from
    GROUP BY ALL
),
changes AS (
    SELECT * FROM in_force
    QUALIFY [unit_price, unit_cost] IS DISTINCT FROM
        lag([unit_price, unit_cost]) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    product_id,
    valid_from,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST) - 1 AS valid_to,
    unit_price,
    unit_cost
FROM changes
