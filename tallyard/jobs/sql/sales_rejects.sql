-- The raw rows that cleaning removes, with the reason and their number.
WITH removed AS (
    SELECT * REPLACE (${filled_discount} AS discount_pct) FROM sales_raw
    EXCEPT ALL
    SELECT * FROM ${sales_clean}
)
SELECT
    *,
    CASE
        WHEN quantity > 0 THEN 'repeat'
        WHEN quantity <= 0 THEN 'bad_quantity'
        ELSE 'null_quantity'
    END AS reason,
    count(*) AS removed_rows
FROM removed
GROUP BY ALL
