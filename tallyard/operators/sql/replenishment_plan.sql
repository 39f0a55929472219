-- The least purchases, month by month, that keep each product at its reorder level.
WITH RECURSIVE counted AS (
    SELECT *, (sold_3m + 2) // 3 AS demand
    FROM ${stock_position}
    WHERE closing_stock IS NOT NULL AND reorder_level IS NOT NULL
),
steps AS (
    SELECT product_id, 0 AS ahead, 0::BIGINT AS opening, 0::BIGINT AS bought, closing_stock AS stock
    FROM counted
    UNION ALL
    SELECT
        product_id, ahead + 1, stock,
        greatest(reorder_level + demand - stock, 0) AS needed, stock + needed - demand
    FROM steps JOIN counted USING (product_id)
    WHERE ahead < 3
)
SELECT
    product_id,
    strftime(month_start + to_months(ahead), '%Y-%m') AS month,
    opening AS opening_stock,
    demand,
    bought AS order_units,
    stock AS closing_stock,
    bought * unit_cost AS order_cost
FROM steps JOIN counted USING (product_id)
WHERE ahead > 0
