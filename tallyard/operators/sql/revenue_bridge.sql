-- Per category, the steps from the revenue of the twelve months before the last to the last.
WITH aged AS (
    SELECT
        *,
        date_diff('month', month_start, max(month_start) OVER ()) // 12 AS years_back,
        (unit_price * quantity BETWEEN amount AND 10 * amount) IS TRUE AS plausible
    FROM ${dated_lines}
),
years AS (
    SELECT
        product_id,
        years_back,
        sum(quantity) FILTER (plausible) AS units,
        100 * sum(unit_price * quantity) FILTER (plausible) AS gross,
        (100 * sum(amount) FILTER (plausible))::HUGEINT AS billed,
        (100 * sum(amount) FILTER (NOT plausible))::HUGEINT AS odd
    FROM aged
    GROUP BY ALL
),
compared AS (
    SELECT
        product_id,
        earlier.billed AS was,
        later.billed AS is_now,
        coalesce(earlier.odd, 0) AS odd_before,
        coalesce(later.odd, 0) AS odd_now,
        later.gross,
        round_even(later.units / earlier.units * earlier.billed, 0)::BIGINT AS billed_as_before,
        round_even(later.units / earlier.units * earlier.gross, 0)::BIGINT AS gross_as_before
    FROM (FROM years WHERE years_back = 1) AS earlier
    FULL JOIN (FROM years WHERE years_back = 0) AS later USING (product_id)
)
SELECT
    category,
    sum(coalesce(was, 0) + odd_before) / 100 AS revenue_before,
    coalesce(sum(billed_as_before - was), 0) / 100 AS volume_effect,
    coalesce(sum(gross - gross_as_before), 0) / 100 AS price_effect,
    coalesce(sum(gross_as_before - billed_as_before - (gross - is_now)), 0) / 100
        AS discount_effect,
    coalesce(sum(is_now) FILTER (was IS NULL), 0) / 100 AS new_products,
    coalesce(sum(-was) FILTER (is_now IS NULL), 0) / 100 AS lost_products,
    sum(odd_now - odd_before) / 100 AS odd_lines,
    sum(coalesce(is_now, 0) + odd_now) / 100 AS revenue_after
FROM compared JOIN products USING (product_id)
GROUP BY category
