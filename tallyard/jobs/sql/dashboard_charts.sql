-- The points of the three standard charts, in drawing order.
WITH trend AS (SELECT *, row_number() OVER (ORDER BY month) AS place FROM ${monthly_trend_with_ma}),
points (chart, series, point_no, label, amount) AS (
    SELECT 'Monthly Revenue Trend', 'Actual Revenue', place, month, revenue FROM trend
    UNION ALL
    SELECT 'Monthly Revenue Trend', '3-Month Moving Avg', place, month, moving_avg_3m FROM trend
    UNION ALL
    SELECT
        'Revenue by Category',
        'Revenue',
        row_number() OVER (ORDER BY total_revenue NULLS FIRST, category NULLS FIRST),
        nullif(category, ''),
        total_revenue
    FROM ${revenue_by_category}
    UNION ALL
    SELECT
        'Revenue by Customer Segment',
        'Revenue',
        row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_type NULLS FIRST),
        nullif(customer_type, ''),
        revenue
    FROM ${customer_segment}
)
SELECT *, amount / 100000 AS lakhs FROM points
