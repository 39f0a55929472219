-- For the customers who first bought in the same month, how many buy in each month from then on.
WITH lines AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS joined
    FROM ${dated_lines} SEMI JOIN customers USING (customer_id)
),
grid AS (
    SELECT
        joined,
        count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(
            joined, (SELECT max(month_start) FROM lines), INTERVAL 1 MONTH
        ))::DATE AS month_start
    FROM lines
    GROUP BY joined
)
SELECT
    strftime(joined, '%Y-%m') AS cohort,
    date_diff('month', joined, month_start) AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM grid LEFT JOIN lines USING (joined, month_start)
GROUP BY joined, month_start, cohort_size
