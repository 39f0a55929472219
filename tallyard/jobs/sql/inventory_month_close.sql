-- Ledger rows for the months from the last stock count to the last delivery.
WITH grid AS (
    SELECT
        product_id,
        strftime(unnest(generate_series(
            month_start + INTERVAL 1 MONTH,
            (SELECT max(received_at) FROM sales_feed),
            INTERVAL 1 MONTH
        )), '%Y-%m') AS month,
        closing_stock AS first_stock,
        reorder_level
    FROM ${aged_inventory}
    WHERE age = 0
),
goods_in AS (
    SELECT product_id, strftime(received_at, '%Y-%m') AS month, sum(quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM stock_receipts)
    GROUP BY ALL
),
goods_out AS (
    SELECT product_id, month, sum(quantity)::BIGINT AS units FROM ${feed_lines} GROUP BY ALL
),
movements AS (
    SELECT grid.*, coalesce(goods_in.units, 0) AS procured, coalesce(goods_out.units, 0) AS sold
    FROM grid
    LEFT JOIN goods_in USING (product_id, month)
    LEFT JOIN goods_out USING (product_id, month)
)
SELECT * FROM ${rolled_stock}
