-- Per product, units dispatched against units sold over the months of the statement.
WITH sales AS (
    SELECT product_id, month, sum(quantity) AS units
    FROM ${dated_lines}
    WHERE product_id IS NOT NULL
        AND month BETWEEN (SELECT min(month) FROM inventory) AND (SELECT max(month) FROM inventory)
    GROUP BY ALL
)
SELECT
    product_id,
    coalesce(sum(sold), 0)::BIGINT AS ledger_units,
    coalesce(sum(units), 0)::BIGINT AS sales_units,
    ledger_units - sales_units AS difference,
    count(*) FILTER (coalesce(sold, 0) <> coalesce(units, 0)) AS months_differing
FROM inventory FULL JOIN sales USING (product_id, month)
GROUP BY product_id
