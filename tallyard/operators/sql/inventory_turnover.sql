-- Stock at cost, and its turnover, per category and month.
SELECT
    category,
    month,
    count(*) AS product_count,
    sum(opening_stock * unit_cost)::BIGINT AS opening_value,
    sum(sold * unit_cost)::BIGINT AS sold_cost,
    sum(closing_stock * unit_cost)::BIGINT AS closing_value,
    if(opening_value + closing_value > 0, 2 * sold_cost / (opening_value + closing_value), NULL)
        AS turnover
FROM inventory JOIN products USING (product_id)
WHERE list_count([unit_cost, opening_stock, sold, closing_stock]) = 4
GROUP BY category, month
