-- Per month, the steps from raw to clean revenue, and the clean revenue that the masters miss.
WITH raw AS (
    SELECT
        strftime(${sale_day}, '%Y-%m') AS month,
        coalesce(sum(net_revenue::DECIMAL(30, 2)), 0) AS everything,
        coalesce(sum(net_revenue::DECIMAL(30, 2)) FILTER (quantity > 0), 0) AS valid
    FROM sales_raw
    GROUP BY ALL
),
clean AS (
    SELECT
        month,
        sum(amount) AS kept,
        sum(amount) FILTER (products.product_id IS NULL) AS no_product,
        sum(amount) FILTER (customers.customer_id IS NULL) AS no_customer
    FROM ${clean_lines} AS lines
    LEFT JOIN products ON lines.product_id = products.product_id
    LEFT JOIN customers ON lines.customer_id = customers.customer_id
    GROUP BY ALL
)
SELECT
    raw.month,
    everything::DOUBLE AS raw_revenue,
    (everything - valid)::DOUBLE AS bad_quantity_revenue,
    (valid - coalesce(kept, 0))::DOUBLE AS repeat_revenue,
    coalesce(kept, 0)::DOUBLE AS clean_revenue,
    coalesce(no_product, 0)::DOUBLE AS no_product_revenue,
    coalesce(no_customer, 0)::DOUBLE AS no_customer_revenue
FROM raw LEFT JOIN clean ON raw.month IS NOT DISTINCT FROM clean.month
