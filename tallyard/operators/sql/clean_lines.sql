-- The clean sale lines with their exact amount and calendar columns.
SELECT
    *,
    net_revenue::DECIMAL(30, 2) AS amount,
    ${sale_day} AS sale_day,
    date_trunc('month', sale_day)::DATE AS month_start,
    strftime(sale_day, '%Y-%m') AS month
FROM ${sales_clean}
