-- A linear forecast per city and category, with the standard error of each prediction.
WITH lines AS ${dated_lines},
sold AS (
    SELECT [city, category] AS pair, month_start, sum(amount) AS billed
    FROM lines JOIN products USING (product_id) JOIN customers USING (customer_id)
    GROUP BY ALL
),
grid AS (
    SELECT
        pair,
        unnest(generate_series(
            min(month_start), (SELECT max(month_start) FROM lines), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM sold
    GROUP BY pair
),
series AS (
    SELECT
        *,
        coalesce(billed, 0)::DOUBLE AS y,
        row_number() OVER (PARTITION BY pair ORDER BY month_start) AS x
    FROM grid LEFT JOIN sold USING (pair, month_start)
),
fits AS (
    SELECT
        pair, max(month_start) AS last_month, count(*) AS n, avg(x) AS mean_x,
        regr_sxx(y, x) AS sxx, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM series
    GROUP BY pair
    HAVING n >= 3
),
errors AS (
    SELECT pair, sum((y - intercept - slope * x) ** 2) AS squared_error, unnest([1, 2, 3]) AS ahead
    FROM series JOIN fits USING (pair)
    GROUP BY pair
)
SELECT
    pair[1] AS city,
    pair[2] AS category,
    strftime(last_month + to_months(ahead), '%Y-%m') AS month,
    intercept + slope * (n + ahead) AS forecast_revenue,
    sqrt(squared_error / (n - 2) * (1 + 1 / n + (n + ahead - mean_x) ** 2 / sxx)) AS std_error
FROM fits JOIN errors USING (pair)
