-- What the three-month revenue forecast would have said after each month, and what came.
WITH months AS ${rounded_months},
fits AS (
    SELECT
        origin.month AS made_after,
        origin.month_start AS last_month,
        count(*) AS n,
        sum(known.position) AS sx,
        sum(known.revenue) AS sy,
        n * sum(known.position * known.position) - sx * sx AS sxx,
        n * sum(known.position * known.revenue) - sx * sy AS sxy,
        unnest([1, 2, 3]) AS months_ahead
    FROM months AS origin JOIN months AS known ON known.position <= origin.position
    GROUP BY origin.month, origin.month_start
    HAVING n >= 12
)
SELECT
    made_after,
    month,
    months_ahead,
    round_even((sy * sxx + sxy * (n * (n - 1 + months_ahead) - sx)) / (n * sxx), 0)
        AS forecast_revenue,
    revenue::DOUBLE AS revenue,
    if(revenue > 0, 100 * (forecast_revenue - revenue) / revenue, NULL) AS error_pct
FROM fits JOIN months ON month_start = last_month + to_months(months_ahead)
