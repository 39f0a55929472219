-- The listed products that have lines, numbered by their revenue in whole units.
WITH totals AS (
    SELECT product_id, sum(quantity)::BIGINT AS units_sold, round(sum(amount))::DOUBLE AS revenue
    FROM ${clean_lines}
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS row_no
FROM totals JOIN products USING (product_id)
