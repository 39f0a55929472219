-- The transaction ids with several clean versions, and the columns in which those differ.
SELECT
    transaction_id,
    count(*) AS versions,
    concat_ws(
        ',',
        if(count(DISTINCT [date]) > 1, 'date', NULL),
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
        if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
        if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL),
        if(count(DISTINCT [net_revenue]) > 1, 'net_revenue', NULL),
        if(count(DISTINCT [unit_cost]) > 1, 'unit_cost', NULL),
        if(count(DISTINCT [total_cost]) > 1, 'total_cost', NULL)
    ) AS differing_columns,
    sum(coalesce(amount, 0))::DOUBLE AS revenue,
    (sum(coalesce(amount, 0)) - max(coalesce(amount, 0)))::DOUBLE AS excess_revenue
FROM ${clean_lines}
GROUP BY transaction_id
HAVING versions >= 2
