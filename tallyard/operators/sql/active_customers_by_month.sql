-- Active, recently active, new and lapsed customers in every month.
WITH bought AS (
    SELECT DISTINCT customer_id, month_start
    FROM ${dated_lines} SEMI JOIN customers USING (customer_id)
),
months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS this
    FROM bought
),
histories AS (
    SELECT
        this,
        customer_id,
        date_diff('month', max(month_start), this) AS since_last,
        date_diff('month', min(month_start), this) AS since_first
    FROM months JOIN bought ON month_start <= this
    GROUP BY this, customer_id
)
SELECT
    strftime(this, '%Y-%m') AS month,
    count(*) FILTER (since_last = 0) AS active_customers,
    count(*) FILTER (since_last <= 2) AS active_3m,
    count(*) FILTER (since_first = 0) AS new_customers,
    count(*) FILTER (since_last = 3) AS lapsed_customers
FROM histories
GROUP BY ALL
