-- The order lines of listed products at the master's price and cost.
SELECT
    order_lines.* EXCLUDE (discount_pct),
    unit_price,
    ${filled_discount} AS discount_pct,
    ${net_of_discount} AS net_revenue,
    unit_cost,
    unit_cost * quantity AS total_cost
FROM order_lines JOIN products USING (product_id)
