-- The clean lines after quantities, discounts, ids and dates are repaired.
WITH judged AS (
    SELECT
        *,
        if(total_cost % nullif(unit_cost, 0) = 0, total_cost // unit_cost, NULL) AS implied,
        if(implied > 0 AND (coalesce(quantity, 0) <= 0 OR quantity = 100 * implied::HUGEINT),
           implied, quantity) AS units,
        if(unit_price > 0 AND units > 0, 100 * unit_price::HUGEINT * units, NULL) AS gross_cents,
        gross_cents - (100 * net_revenue::DECIMAL(30, 2))::HUGEINT AS given_cents,
        sign(given_cents) * ((2000 * abs(given_cents) + gross_cents) // (2 * gross_cents))
            AS tenths,
        count(*) FILTER (discount_pct = 0) OVER (
            PARTITION BY transaction_id, date, product_id, customer_id, quantity, unit_price,
                net_revenue, unit_cost, total_cost
        ) AS stated_zeros,
        coalesce(
            if(date SIMILAR TO '\d{4}-\d\d?-\d\d?', try_strptime(date, '%Y-%m-%d'), NULL),
            if(date SIMILAR TO '\d{4}/\d\d/\d\d', try_strptime(date, '%Y/%m/%d'), NULL),
            if(date SIMILAR TO '\d\d/\d\d/\d{4}', try_strptime(date, '%d/%m/%Y'), NULL),
            if(date SIMILAR TO '\d{4}-\d\d-\d\d', try_strptime(date, '%Y-%d-%m'), NULL)
        ) AS day
    FROM sales_raw
),
ids AS (
    SELECT
        kind, id,
        min(if(bool_or(listed), id, NULL)) OVER (PARTITION BY kind, translate(
            trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        )) AS suggested
    FROM (
        SELECT 'product' AS kind, product_id AS id, false AS listed FROM sales_raw
        UNION ALL SELECT 'customer', customer_id, false FROM sales_raw
        UNION ALL SELECT 'product', product_id, true FROM products
        UNION ALL SELECT 'customer', customer_id, true FROM customers
    )
    GROUP BY kind, id
    QUALIFY NOT bool_or(listed)
),
lines AS (
    SELECT
        transaction_id,
        if(year(day) > 0, strftime(day, '%Y-%m-%d'), date) AS date,
        coalesce(product.suggested, product_id) AS product_id,
        coalesce(customer.suggested, customer_id) AS customer_id,
        units AS quantity,
        unit_price,
        CASE
            WHEN NOT isnan(discount_pct) THEN discount_pct
            WHEN stated_zeros = 0 AND tenths BETWEEN 0 AND 1000 THEN tenths / 10
            ELSE 0
        END AS discount_pct,
        net_revenue, unit_cost, total_cost
    FROM judged
    LEFT JOIN ids AS product ON product.kind = 'product' AND product.id = product_id
    LEFT JOIN ids AS customer ON customer.kind = 'customer' AND customer.id = customer_id
    WHERE units > 0
)
SELECT *, false AS repaired FROM (FROM lines INTERSECT FROM ${sales_clean})
UNION ALL
SELECT *, true FROM (FROM lines EXCEPT FROM ${sales_clean})
