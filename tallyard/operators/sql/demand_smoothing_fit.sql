-- Exponential smoothing of each product's demand, month by month, with its best weight.
WITH RECURSIVE series AS (SELECT * FROM ${product_months} WHERE history_months >= 3),
smoothed AS (
    SELECT
        product_id, history_months, position,
        unnest(range(1, 20)) / 20 AS alpha, units AS level, 0::DOUBLE AS squared_error
    FROM series
    WHERE position = 0
    UNION ALL
    SELECT
        series.product_id, series.history_months, series.position,
        alpha, level + alpha * (units - level), squared_error + (units - level) ** 2
    FROM smoothed JOIN series
        ON series.product_id = smoothed.product_id AND series.position = smoothed.position + 1
),
near_best AS (
    SELECT * FROM smoothed
    WHERE position = history_months - 1
    QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY product_id) * (1 + 1e-9)
)
SELECT product_id, alpha, squared_error, level AS forecast_units
FROM near_best
QUALIFY alpha = min(alpha) OVER (PARTITION BY product_id)
