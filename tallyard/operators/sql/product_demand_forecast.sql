-- Each product's trend line over the next three months, never below zero.
WITH fits AS (
    SELECT
        product_id,
        history_months,
        max(month_start) AS last_month,
        regr_intercept(units, position) AS intercept,
        regr_slope(units, position) AS slope,
        unnest([1, 2, 3]) AS ahead
    FROM ${product_months}
    GROUP BY product_id, history_months
)
SELECT
    product_id,
    strftime(last_month + to_months(ahead), '%Y-%m') AS month,
    history_months,
    if(history_months > 1, greatest(intercept + slope * (history_months - 1 + ahead), 0), NULL)
        AS forecast_units
FROM fits
