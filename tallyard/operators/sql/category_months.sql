-- Revenue of each category in every month that the dated lines span.
WITH lines AS ${dated_lines},
sold AS (
    SELECT category, month_start, sum(amount) AS revenue
    FROM lines JOIN products USING (product_id)
    GROUP BY ALL
),
span AS (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM lines),
grid AS (SELECT DISTINCT category, unnest((FROM span))::DATE AS month_start FROM sold)
SELECT grid.*, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN sold
    ON grid.category IS NOT DISTINCT FROM sold.category AND grid.month_start = sold.month_start
