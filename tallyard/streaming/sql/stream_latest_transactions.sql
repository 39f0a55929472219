-- The valid line of each transaction that was received last.
SELECT
    * EXCLUDE (delivery_id, received_at) REPLACE (${filled_discount} AS discount_pct), delivery_id
FROM sales_feed
WHERE quantity > 0
QUALIFY row_number()
    OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1
