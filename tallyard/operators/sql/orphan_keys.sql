-- The ids that a master lacks, with their lines, revenue and likely repair.
WITH lines AS ${clean_lines},
ids AS (
    SELECT 'product_id' AS key_column, product_id AS key_value, amount, false AS listed FROM lines
    UNION ALL SELECT 'customer_id', customer_id, amount, false FROM lines
    UNION ALL SELECT 'product_id', product_id, NULL, true FROM products
    UNION ALL SELECT 'customer_id', customer_id, NULL, true FROM customers
)
SELECT
    key_column,
    key_value,
    count(*) AS line_count,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    min(CASE WHEN bool_or(listed) THEN key_value END) OVER (
        PARTITION BY key_column, translate(
            trim(key_value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        )
    ) AS suggested_id
FROM ids
GROUP BY key_column, key_value
QUALIFY NOT bool_or(listed)
