-- Rows with a bad quantity, rows without a discount, and ids on several rows.
SELECT
    count(*) FILTER (quantity <= 0) AS bad_quantity_rows,
    count(*) FILTER (discount_pct IS NULL OR isnan(discount_pct)) AS missing_discount_rows,
    (SELECT count(*) FROM ${duplicate_transactions}) AS duplicate_transaction_ids
FROM sales_raw
