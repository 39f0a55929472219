-- Units of each listed product in every month from its first sale to the last month of all sales.
WITH lines AS ${dated_lines},
sold AS (
    SELECT product_id, month_start, sum(quantity) AS units
    FROM lines SEMI JOIN products USING (product_id)
    GROUP BY ALL
),
grid AS (
    SELECT
        product_id,
        unnest(generate_series(
            min(month_start), (SELECT max(month_start) FROM lines), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM sold
    GROUP BY product_id
)
SELECT
    grid.*,
    coalesce(units, 0)::DOUBLE AS units,
    row_number() OVER (PARTITION BY product_id ORDER BY month_start) - 1 AS position,
    count(*) OVER (PARTITION BY product_id) AS history_months
FROM grid LEFT JOIN sold USING (product_id, month_start)
