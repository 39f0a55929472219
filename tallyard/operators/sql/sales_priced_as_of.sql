-- Dated order lines at the price and cost in force on their day.
WITH lines AS (SELECT *, ${sale_day} AS sale_day FROM order_lines WHERE sale_day IS NOT NULL),
priced AS (
    SELECT
        lines.*,
        coalesce(in_force.unit_price, products.unit_price) AS unit_price,
        coalesce(in_force.unit_cost, products.unit_cost) AS unit_cost
    FROM lines
    LEFT JOIN products USING (product_id)
    LEFT JOIN LATERAL (
        SELECT
            arg_max(updates.unit_price, (effective_date, update_id)) AS unit_price,
            arg_max(updates.unit_cost, (effective_date, update_id)) AS unit_cost
        FROM product_updates AS updates
        WHERE updates.product_id = lines.product_id AND effective_date <= lines.sale_day
    ) AS in_force ON true
)
SELECT
    transaction_id, date, product_id, customer_id, quantity, unit_price, discount_pct,
    ${net_of_discount} AS net_revenue,
    unit_cost,
    unit_cost * quantity AS total_cost
FROM priced
