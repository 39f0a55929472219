-- The latest stock split by month of purchase, first in, first out.
WITH counted AS (
    SELECT product_id, closing_stock AS stock, unit_cost FROM ${stock_position} WHERE stock > 0
),
purchases AS (
    SELECT *, greatest(coalesce(procured, 0), 0) AS bought
    FROM ${aged_inventory} JOIN counted USING (product_id)
),
layers AS (
    SELECT
        product_id, unit_cost, month, age,
        least(stock, sum(bought) OVER newest_first)
            - least(stock, sum(bought) OVER newest_first - bought) AS units
    FROM purchases
    WINDOW newest_first AS (PARTITION BY product_id ORDER BY age)
    UNION ALL
    SELECT product_id, unit_cost, NULL, NULL, stock - sum(bought)
    FROM purchases
    GROUP BY product_id, unit_cost, stock
)
SELECT
    product_id,
    month AS procured_month,
    age AS age_months,
    units::BIGINT AS units,
    (units * unit_cost)::BIGINT AS stock_value
FROM layers
WHERE units > 0
