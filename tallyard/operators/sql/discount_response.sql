-- The least-squares line of quantity on discount per category and customer type.
SELECT
    category,
    customer_type,
    count(*) AS line_count,
    if(count(DISTINCT discount_pct) > 1, regr_intercept(quantity, discount_pct), NULL) AS intercept,
    if(count(DISTINCT discount_pct) > 1, regr_slope(quantity, discount_pct), NULL) AS slope
FROM ${clean_lines} JOIN products USING (product_id) JOIN customers USING (customer_id)
WHERE discount_pct BETWEEN 0 AND 100
GROUP BY category, customer_type
