-- Lines and revenue per trading day, by whether their first copy came within two days.
WITH arrivals AS (
    SELECT
        * EXCLUDE (delivery_id, received_at) REPLACE (${filled_discount} AS discount_pct),
        min(received_at)::DATE AS arrived_on
    FROM sales_feed
    WHERE quantity > 0
    GROUP BY ALL
),
lines AS (
    SELECT
        ${sale_day} AS sale_day,
        arrived_on > sale_day + 2 AS late,
        net_revenue::DECIMAL(30, 2) AS amount
    FROM arrivals
)
SELECT
    sale_day,
    count(*) FILTER (NOT late) AS on_time_lines,
    coalesce(sum(amount) FILTER (NOT late), 0)::DOUBLE AS on_time_revenue,
    count(*) FILTER (late) AS late_lines,
    coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_revenue
FROM lines
WHERE sale_day IS NOT NULL
GROUP BY ALL
