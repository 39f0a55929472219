-- Monthly revenue with its three-row moving average and least-squares line.
SELECT
    month,
    revenue::DOUBLE AS revenue,
    month_start AS month_dt,
    if(position >= 2, avg(revenue) OVER (ORDER BY position ROWS 2 PRECEDING), NULL)
        AS moving_avg_3m,
    if(
        count(*) OVER () > 1,
        regr_intercept(revenue, position) OVER ()
            + position * regr_slope(revenue, position) OVER (),
        NULL
    ) AS trend_line
FROM ${rounded_months}
ORDER BY month
