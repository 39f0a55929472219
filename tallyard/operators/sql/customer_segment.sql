-- Buyers, revenue and revenue per buyer for each customer type.
WITH totals AS (
    SELECT customer_type, count(DISTINCT customer_id) AS buyers, sum(amount) AS billed
    FROM ${clean_lines} JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    customer_type,
    buyers AS num_customers,
    round(billed)::DOUBLE AS revenue,
    (sign(billed) * ((abs(100 * billed)::HUGEINT + 50 * buyers) // (100 * buyers)))::DOUBLE
        AS avg_revenue_per_customer
FROM totals
ORDER BY revenue DESC NULLS LAST, customer_type NULLS FIRST
