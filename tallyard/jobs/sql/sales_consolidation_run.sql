-- The corrected clean lines of all sources, totalled by month, first source and current category.
WITH offered AS (
    SELECT *, 1 AS place FROM sales_raw
    UNION ALL SELECT * EXCLUDE (file_name, line_no, status), 2 FROM ${sales_csv_ingest}
    UNION ALL SELECT * EXCLUDE (delivery_id, received_at), 3 FROM sales_feed
    UNION ALL SELECT *, 4 FROM ${sales_priced_as_of}
),
lines AS (
    SELECT
        * EXCLUDE (place) REPLACE (${filled_discount} AS discount_pct),
        ['export', 'depot', 'feed', 'orders'][min(place)] AS source
    FROM offered
    WHERE quantity > 0 AND NOT EXISTS (
        FROM sales_corrections AS issued
        WHERE issued.transaction_id = offered.transaction_id
            AND correction_type IN ('replace', 'void')
    )
    GROUP BY ALL
    UNION ALL
    SELECT * EXCLUDE (corrected), 'correction' FROM ${sales_corrections_merge} WHERE corrected
)
SELECT
    strftime(${sale_day}, '%Y-%m') AS month,
    source,
    category,
    count(*) AS line_count,
    try_cast(sum(quantity) AS BIGINT) AS units_sold,
    coalesce(sum(amount), 0)::VARCHAR::DOUBLE AS revenue,
    coalesce(sum(amount - total_cost), 0)::VARCHAR::DOUBLE AS gross_margin
FROM (SELECT *, net_revenue::VARCHAR::DECIMAL(38, 12) AS amount FROM lines)
LEFT JOIN ${product_master_upsert} USING (product_id)
GROUP BY ALL
