-- Errors of three one-month-ahead methods on each product's last six months.
WITH predictions AS (
    SELECT
        product_id,
        units,
        avg(units) OVER (in_order ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS moving_avg_3m,
        regr_intercept(units, position) OVER earlier
            + position * regr_slope(units, position) OVER earlier AS linear_trend,
        lag(units, 12) OVER in_order AS last_year
    FROM ${product_months}
    WHERE history_months >= 18
    WINDOW
        in_order AS (PARTITION BY product_id ORDER BY position),
        earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY position >= history_months - 6
)
SELECT
    product_id,
    method,
    avg(abs(predicted - units)) AS mean_abs_error,
    avg(predicted - units) AS bias
FROM predictions UNPIVOT (predicted FOR method IN (moving_avg_3m, linear_trend, last_year))
GROUP BY ALL
