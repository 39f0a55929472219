-- The feed's revenue, distinct transactions and distinct customers per city.
SELECT
    city,
    round(sum(amount))::DOUBLE AS revenue,
    count(DISTINCT transaction_id) AS transactions,
    count(DISTINCT customer_id) AS active_customers
FROM ${feed_lines} JOIN customers USING (customer_id)
GROUP BY ALL
