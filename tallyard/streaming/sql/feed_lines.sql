-- The clean feed lines with their exact amount and calendar columns.
SELECT
    *,
    net_revenue::DECIMAL(30, 2) AS amount,
    ${sale_day} AS sale_day,
    strftime(sale_day, '%Y-%m') AS month
FROM ${stream_sales_clean}
