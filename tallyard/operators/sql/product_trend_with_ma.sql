-- Each product's monthly revenue with its own moving average and least-squares line.
WITH series AS (
    SELECT
        product_id,
        month,
        round(sum(amount))::DOUBLE AS revenue,
        row_number() OVER (PARTITION BY product_id ORDER BY month) - 1 AS position
    FROM ${dated_lines} SEMI JOIN products USING (product_id)
    WHERE amount IS NOT NULL
    GROUP BY product_id, month
)
SELECT
    product_id,
    month,
    revenue,
    if(position >= 2, avg(revenue) OVER (product ORDER BY position ROWS 2 PRECEDING), NULL)
        AS moving_avg_3m,
    if(
        count(*) OVER product > 1,
        regr_intercept(revenue, position) OVER product
            + position * regr_slope(revenue, position) OVER product,
        NULL
    ) AS trend_line
FROM series
WINDOW product AS (PARTITION BY product_id)
