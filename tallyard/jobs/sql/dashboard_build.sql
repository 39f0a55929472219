-- Every numeric cell of the dashboard's headline and summary sheets.
WITH trend AS ${monthly_trend_with_ma},
sheet_rows AS (
    SELECT
        'Category_Summary' AS sheet,
        row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST) AS row_no,
        category AS label,
        ['total_revenue', 'gross_margin', 'margin_pct'] AS headings,
        [total_revenue, gross_margin, margin_pct] AS amounts
    FROM ${revenue_by_category}
    UNION ALL
    SELECT
        'Monthly_Summary', row_number() OVER (ORDER BY month), month,
        ['Revenue', '3-Month Moving Avg'], [revenue, moving_avg_3m]
    FROM trend
    UNION ALL
    SELECT
        'Monthly_Summary', (SELECT count(*) FROM trend) + row_number() OVER (ORDER BY month), month,
        ['Forecast Revenue'], [forecast_revenue]
    FROM ${revenue_forecast_next3}
    UNION ALL
    SELECT
        'Customer_Segment',
        row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_type NULLS FIRST),
        customer_type,
        ['Num Customers', 'Revenue', 'Avg Revenue / Customer'],
        [num_customers, revenue, avg_revenue_per_customer]
    FROM ${customer_segment}
    UNION ALL
    SELECT
        'City_Summary',
        row_number() OVER (ORDER BY revenue DESC NULLS LAST, city NULLS FIRST),
        city,
        ['Revenue', 'Transactions'],
        [revenue, transactions]
    FROM ${city_performance}
    UNION ALL
    SELECT 'Top10_Products', row_no, product_name, ['Units Sold', 'Revenue'], [units_sold, revenue]
    FROM ${ranked_products}
    WHERE row_no <= 10
    UNION ALL
    SELECT
        'Dashboard', 1, NULL,
        ['Total Revenue', 'Gross Margin %', 'Total Transactions', 'Active Customers'],
        [total_revenue, gross_margin_pct, total_transactions, active_customers]
    FROM ${kpi_summary}
)
SELECT
    sheet,
    row_no,
    unnest(headings) AS heading,
    nullif(label, '') AS label,
    unnest(amounts) AS amount
FROM sheet_rows
