-- Each reorder level beside the monthly sale that nine in ten of the past year's months kept to.
WITH past_year AS (
    SELECT
        product_id,
        sold,
        10 * count(*) OVER (product ORDER BY sold) >= 9 * count(*) OVER product AS covers
    FROM ${aged_inventory}
    WHERE age < 12 AND sold IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
),
levels AS (SELECT product_id, reorder_level FROM ${aged_inventory} WHERE age = 0)
SELECT
    product_id,
    count(*) AS month_count,
    reorder_level,
    min(sold) FILTER (covers) AS suggested_level,
    sum((sold > reorder_level)::INTEGER)::BIGINT AS months_above
FROM past_year JOIN levels USING (product_id)
GROUP BY product_id, reorder_level
HAVING month_count >= 6
