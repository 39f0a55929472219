-- Rows of the feed, and those with each kind of fault, per day of receipt.
SELECT
    received_at::DATE AS received_day,
    count(*) AS row_count,
    count(*) FILTER (quantity <= 0) AS bad_quantity_rows,
    count(*) FILTER (discount_pct IS NULL OR isnan(discount_pct)) AS missing_discount_rows,
    count(*) FILTER (sale_day IS NULL) AS undated_rows,
    count(*) FILTER (sale_day + 3 <= received_at::DATE) AS late_rows,
    count(*) - count(DISTINCT transaction_id) AS repeated_id_rows
FROM (SELECT *, ${sale_day} AS sale_day FROM sales_feed)
GROUP BY received_day
