-- Rows, nulls, distinct values and the weight of the commonest value of each raw column.
WITH numbers_by_value AS (
    SELECT * REPLACE (
        if(isnan(discount_pct), NULL, discount_pct + 0) AS discount_pct,
        if(isnan(net_revenue), NULL, net_revenue + 0) AS net_revenue
    )
    FROM sales_raw
),
frequencies AS (
    SELECT column_name, value, count(*) AS frequency
    FROM (SELECT COLUMNS(*)::VARCHAR FROM numbers_by_value)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    (SELECT count(*) FROM sales_raw) AS row_count,
    ((SELECT count(*) FROM sales_raw) - coalesce(sum(frequency), 0))::BIGINT AS null_count,
    count(value) AS distinct_values,
    coalesce(max(frequency), 0) AS top_value_rows
FROM (DESCRIBE sales_raw) LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
