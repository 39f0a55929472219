-- The runs of consecutive months that a product closed below its reorder level.
WITH low AS (
    SELECT *, lag(age) OVER (PARTITION BY product_id ORDER BY month) AS previous_age
    FROM ${aged_inventory}
    WHERE closing_stock < reorder_level
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (previous_age IS DISTINCT FROM age + 1)
            OVER (PARTITION BY product_id ORDER BY month) AS spell
    FROM low
)
SELECT
    product_id,
    min(month) AS first_month,
    max(month) AS last_month,
    count(*) AS month_count,
    min(closing_stock) AS lowest_stock,
    sum(greatest(coalesce(sold - opening_stock - procured, 0), 0))::BIGINT AS unmet_units,
    bool_or(age = 0) AS ongoing
FROM numbered
GROUP BY product_id, spell
