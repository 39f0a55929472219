-- Listed products that sales and receipts since the last count have left below their reorder level.
WITH goods_in AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM (SELECT DISTINCT * FROM stock_receipts)
    WHERE strftime(received_at, '%Y-%m') > (SELECT max(month) FROM inventory)
    GROUP BY ALL
),
goods_out AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM ${feed_lines}
    WHERE month > (SELECT max(month) FROM inventory)
    GROUP BY ALL
)
SELECT
    product_id,
    coalesce(goods_in.units, 0) AS received,
    coalesce(goods_out.units, 0) AS sold,
    greatest(closing_stock + received - coalesce(goods_out.units, 0), 0) AS stock,
    reorder_level
FROM ${stock_position}
LEFT JOIN goods_in USING (product_id)
LEFT JOIN goods_out USING (product_id)
WHERE closing_stock IS NOT NULL AND stock < reorder_level
