-- Revenue and margin per category of the rows of "lines", which the including file provides.
WITH totals AS (
    SELECT
        category,
        (100 * sum(amount))::HUGEINT AS billed,
        (100 * sum(amount - total_cost))::HUGEINT AS earned
    FROM lines JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT
    category,
    (sign(billed) * ((abs(billed) + 50) // 100))::DOUBLE AS total_revenue,
    (sign(earned) * ((abs(earned) + 50) // 100))::DOUBLE AS gross_margin,
    sign(earned) * sign(billed) * ((2000 * abs(earned) + abs(billed)) // nullif(2 * abs(billed), 0))
        / 10 AS margin_pct
FROM totals
