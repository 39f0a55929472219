-- Revenue per city on every calendar day, with its trailing means.
WITH lines AS ${dated_lines},
sold AS (
    SELECT city, sale_day, sum(amount) AS billed
    FROM lines JOIN customers USING (customer_id)
    GROUP BY ALL
),
span AS (SELECT generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY) FROM lines),
grid AS (SELECT city, unnest((FROM span))::DATE AS sale_day FROM (SELECT DISTINCT city FROM sold)),
daily AS (
    SELECT grid.*, coalesce(billed, 0) AS billed
    FROM grid LEFT JOIN sold
        ON grid.city IS NOT DISTINCT FROM sold.city AND grid.sale_day = sold.sale_day
)
SELECT
    city,
    sale_day,
    billed::DOUBLE AS revenue,
    if(count(*) OVER one_week = 7, sum(billed) OVER one_week::DOUBLE / 7, NULL) AS moving_avg_7d,
    if(count(*) OVER four_weeks = 28, sum(billed) OVER four_weeks::DOUBLE / 28, NULL)
        AS moving_avg_28d
FROM daily
WINDOW
    one_week AS (PARTITION BY city ORDER BY sale_day ROWS 6 PRECEDING),
    four_weeks AS (PARTITION BY city ORDER BY sale_day ROWS 27 PRECEDING)
