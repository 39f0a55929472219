-- The transaction ids on more than one raw row.
SELECT DISTINCT transaction_id, count(*) OVER (PARTITION BY transaction_id) AS occurrences
FROM sales_raw
QUALIFY occurrences >= 2
