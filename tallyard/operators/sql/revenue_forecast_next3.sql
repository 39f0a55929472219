-- The trend line of monthly revenue over the next three months, rounded with halves to even.
WITH sums AS (
    SELECT
        max(month_start) AS last_month,
        count(*) AS n,
        sum(position) AS sx,
        sum(revenue) AS sy,
        n * sum(position * position) - sx * sx AS sxx,
        n * sum(position * revenue) - sx * sy AS sxy
    FROM ${rounded_months}
    HAVING n > 0
)
SELECT
    strftime(last_month + to_months(ahead), '%Y-%m') AS month,
    round_even((sy * sxx + sxy * (n * (n - 1 + ahead) - sx)) / nullif(n * sxx, 0), 0)
        AS forecast_revenue
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM sums)
ORDER BY month
