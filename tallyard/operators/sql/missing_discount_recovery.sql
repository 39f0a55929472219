-- For lines without a discount, the one that the billed amount implies.
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (discount_pct)
    FROM sales_raw
    WHERE quantity > 0 AND (discount_pct IS NULL OR isnan(discount_pct))
),
implied AS (
    SELECT
        *,
        if(unit_price > 0, 100 * unit_price::HUGEINT * quantity, NULL) AS gross_cents,
        gross_cents - (100 * net_revenue::DECIMAL(30, 2))::HUGEINT AS given_cents,
        sign(given_cents) * ((2000 * abs(given_cents) + gross_cents) // (2 * gross_cents)) AS tenths
    FROM lines
)
SELECT
    transaction_id,
    quantity,
    unit_price,
    net_revenue,
    if(tenths BETWEEN 0 AND 1000, tenths / 10, NULL) AS implied_discount_pct
FROM implied
