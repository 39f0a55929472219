-- The spellings of a master label other than its commonest.
WITH labels (label_column, label) AS (
    SELECT 'category', category FROM products
    UNION ALL SELECT 'customer_type', customer_type FROM customers
    UNION ALL SELECT 'city', city FROM customers
)
SELECT
    label_column,
    label,
    count(*) AS row_count,
    first_value(label) OVER (
        PARTITION BY label_column, translate(
            trim(label, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        )
        ORDER BY count(*) DESC, label
    ) AS suggested_label
FROM labels
WHERE label IS NOT NULL
GROUP BY label_column, label
QUALIFY label <> suggested_label
