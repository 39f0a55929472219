-- The ten best products of each city and month.
WITH totals AS (
    SELECT
        city, month, product_id, product_name,
        sum(quantity)::BIGINT AS units_sold,
        coalesce(sum(amount), 0) AS billed
    FROM ${dated_lines} JOIN products USING (product_id) JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    city,
    month,
    row_number() OVER (PARTITION BY city, month ORDER BY billed DESC, product_id) AS revenue_rank,
    product_id,
    product_name,
    units_sold,
    billed::DOUBLE AS revenue
FROM totals
QUALIFY revenue_rank <= 10
