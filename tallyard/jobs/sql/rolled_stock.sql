-- Ledger rows, month after month, from the "movements" that the including file provides.
WITH RECURSIVE numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY month) AS step FROM movements
),
stock AS (
    SELECT product_id, step, coalesce(first_stock, 0) AS opening FROM numbered WHERE step = 1
    UNION ALL
    SELECT product_id, step + 1, greatest(opening + procured - sold, 0)
    FROM stock JOIN numbered USING (product_id, step)
)
SELECT
    product_id,
    month,
    opening AS opening_stock,
    procured,
    sold,
    greatest(opening + procured - sold, 0) AS closing_stock,
    reorder_level
FROM stock JOIN numbered USING (product_id, step)
