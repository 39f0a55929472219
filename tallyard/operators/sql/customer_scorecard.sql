-- Recency, frequency, revenue and margin of every customer, ranked within its type.
WITH lines AS ${dated_lines}
SELECT
    customer_id,
    customer_type,
    max(sale_day) AS last_sale,
    date_diff('day', max(sale_day), (SELECT max(sale_day) FROM lines)) AS days_idle,
    count(DISTINCT transaction_id) AS transactions,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(amount - total_cost), 0)::DOUBLE AS gross_margin,
    rank() OVER (PARTITION BY customer_type ORDER BY coalesce(sum(amount), 0) DESC) AS segment_rank
FROM customers LEFT JOIN lines USING (customer_id)
GROUP BY customer_id, customer_type
