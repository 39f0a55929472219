-- The ledger rebuilt from first opening stock, procurement and raw sales.
WITH statement AS ${aged_inventory},
grid AS (
    SELECT
        product_id,
        strftime(unnest(generate_series(
            min(month_start), (SELECT max(month_start) FROM statement), INTERVAL 1 MONTH
        )), '%Y-%m') AS month
    FROM statement SEMI JOIN products USING (product_id)
    GROUP BY product_id
),
movements AS (
    SELECT
        grid.*,
        opening_stock AS first_stock,
        coalesce(procured, 0) AS procured,
        coalesce(sales.sold, 0) AS sold,
        reorder_level
    FROM grid
    LEFT JOIN inventory USING (product_id, month)
    LEFT JOIN ${monthly_units_sold} AS sales USING (product_id, month)
)
SELECT * FROM ${rolled_stock}
