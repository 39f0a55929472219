-- Lines, buyers, revenue and margin for all sixteen groupings of four dimensions.
SELECT
    coalesce(nullif(concat_ws(
        ',',
        if(grouping(month) = 0, 'month', NULL),
        if(grouping(category) = 0, 'category', NULL),
        if(grouping(city) = 0, 'city', NULL),
        if(grouping(customer_type) = 0, 'customer_type', NULL)
    ), ''), 'total') AS grouped_by,
    month,
    category,
    city,
    customer_type,
    count(*) AS line_count,
    count(DISTINCT customer_id) AS num_customers,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(amount - total_cost), 0)::DOUBLE AS gross_margin
FROM ${dated_lines} JOIN products USING (product_id) JOIN customers USING (customer_id)
GROUP BY CUBE (month, category, city, customer_type)
HAVING line_count > 0
