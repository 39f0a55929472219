-- The label and amount of every row of the six standing reports, in each report's order.
SELECT
    'revenue_by_category' AS report,
    row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST) AS row_no,
    category AS label,
    total_revenue AS amount
FROM ${revenue_by_category}
UNION ALL
SELECT 'monthly_revenue_trend', row_number() OVER (ORDER BY month NULLS FIRST), month, revenue
FROM ${monthly_revenue_trend}
UNION ALL
SELECT 'top_ten_products', row_no, product_name, revenue FROM ${ranked_products} WHERE row_no <= 10
UNION ALL
SELECT
    'customer_segment',
    row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_type NULLS FIRST),
    customer_type,
    revenue
FROM ${customer_segment}
UNION ALL
SELECT
    'city_performance',
    row_number() OVER (ORDER BY revenue DESC NULLS LAST, city NULLS FIRST),
    city,
    revenue
FROM ${city_performance}
UNION ALL
SELECT
    'at_risk_inventory',
    row_number() OVER (ORDER BY closing_stock, product_id),
    product_id,
    closing_stock
FROM ${at_risk_inventory}
