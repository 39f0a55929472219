-- Every cell of the three answers of the example script.
WITH answers AS (
    SELECT
        1 AS answer_no,
        row_number() OVER (ORDER BY customer_id) AS row_no,
        ['customer_id', 'city', 'units'] AS names,
        [customer_id, city, sum(quantity)::VARCHAR] AS cells
    FROM ${sales_clean} JOIN customers USING (customer_id)
    WHERE discount_pct > 0
    GROUP BY customer_id, city
    UNION ALL
    SELECT
        2,
        row_number() OVER (ORDER BY month),
        ['month', 'low_products'],
        [month, count(*) FILTER (closing_stock < reorder_level)::VARCHAR]
    FROM inventory
    GROUP BY month
    UNION ALL
    SELECT 3, 1, ['note', 'product_count'], ['it''s; --done', count(*)::VARCHAR] FROM products
)
SELECT
    answer_no::BIGINT AS answer_no,
    row_no,
    unnest(names) AS column_name,
    unnest(cells) AS cell_value
FROM answers
