-- Each category's monthly revenue as a multiple of that a month and a year earlier.
WITH compared AS (
    SELECT
        category,
        strftime(month_start, '%Y-%m') AS month,
        revenue::DOUBLE AS revenue,
        (100 * revenue)::DOUBLE AS cents,
        lag(100 * revenue, 1) OVER in_order::DOUBLE AS a_month_ago,
        lag(100 * revenue, 12) OVER in_order::DOUBLE AS a_year_ago
    FROM ${category_months}
    WINDOW in_order AS (PARTITION BY category ORDER BY month_start)
)
SELECT
    category,
    month,
    revenue,
    if(a_month_ago > 0, cents / a_month_ago, NULL) AS month_ratio,
    if(a_year_ago > 0, cents / a_year_ago, NULL) AS year_ratio
FROM compared
