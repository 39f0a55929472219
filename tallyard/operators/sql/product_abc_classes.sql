-- Products by revenue, classed by the share of revenue that is ranked above them.
WITH totals AS (
    SELECT product_id, sum(amount) AS billed
    FROM ${clean_lines} SEMI JOIN products USING (product_id)
    GROUP BY ALL
    HAVING billed > 0
)
SELECT
    product_id,
    billed::DOUBLE AS revenue,
    row_number() OVER ranking AS revenue_rank,
    sum(billed) OVER ranking::DOUBLE / sum(billed) OVER ()::DOUBLE AS cumulative_share,
    CASE
        WHEN 100 * (sum(billed) OVER ranking - billed) < 80 * sum(billed) OVER () THEN 'A'
        WHEN 100 * (sum(billed) OVER ranking - billed) < 95 * sum(billed) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM totals
WINDOW ranking AS (ORDER BY billed DESC, product_id)
