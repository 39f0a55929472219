-- Stock that would last over six months at the recent rate of sale.
SELECT
    product_id,
    category,
    closing_stock,
    sold_3m,
    3 * closing_stock / nullif(sold_3m, 0) AS months_of_cover,
    closing_stock * unit_cost AS stock_value
FROM ${stock_position}
WHERE closing_stock > 2 * sold_3m
