-- The stated amounts that are more than a cent away from what the line's other figures give.
WITH lines AS ${clean_lines},
checks AS (
    SELECT
        transaction_id,
        'net_revenue' AS amount_column,
        (1000 * amount)::HUGEINT AS stated_mills,
        unit_price::HUGEINT * quantity * (1000 - (10 * discount_pct)::BIGINT) AS expected_mills
    FROM lines
    UNION ALL
    SELECT
        transaction_id,
        'total_cost',
        1000 * total_cost::HUGEINT,
        1000 * unit_cost::HUGEINT * quantity
    FROM lines
)
SELECT
    transaction_id, amount_column, stated_mills / 1000 AS stated, expected_mills / 1000 AS expected
FROM checks
WHERE abs(stated_mills - expected_mills) > 10
