-- Each customer type's buyers, revenue and share of the month.
SELECT
    month,
    customer_type,
    count(DISTINCT customer_id) AS num_customers,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(100 * sum(amount), 0)::DOUBLE
        / nullif(100 * sum(sum(amount)) OVER (PARTITION BY month), 0)::DOUBLE AS revenue_share
FROM ${dated_lines} JOIN customers USING (customer_id)
GROUP BY month, customer_type
