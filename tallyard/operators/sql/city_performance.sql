-- Revenue and distinct transactions per city.
SELECT city, round(sum(amount))::DOUBLE AS revenue, count(DISTINCT transaction_id) AS transactions
FROM ${clean_lines} JOIN customers USING (customer_id)
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, city NULLS FIRST
