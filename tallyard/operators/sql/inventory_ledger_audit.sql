-- The faults in the warehouse statement.
WITH compared AS (
    SELECT
        *,
        5 - list_count([opening_stock, procured, sold, closing_stock, reorder_level]) AS nulls,
        opening_stock + procured - sold AS balance,
        lag(age) OVER in_order - age AS months_since_last,
        lag(closing_stock) OVER in_order AS last_closing
    FROM ${aged_inventory}
    WINDOW in_order AS (PARTITION BY product_id ORDER BY month)
)
SELECT product_id, month, 'null_value' AS issue, nulls AS difference FROM compared WHERE nulls > 0
UNION ALL
SELECT product_id, month, 'balance', closing_stock - greatest(balance, 0) FROM compared
WHERE balance IS NOT NULL AND closing_stock <> greatest(balance, 0)
UNION ALL
SELECT product_id, month, 'carry_over', opening_stock - last_closing FROM compared
WHERE months_since_last = 1 AND opening_stock <> last_closing
UNION ALL
SELECT product_id, month, 'gap', months_since_last - 1 FROM compared WHERE months_since_last > 1
