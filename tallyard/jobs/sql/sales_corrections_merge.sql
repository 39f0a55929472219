-- The clean lines after each transaction's last replacement or void.
WITH deciding AS (
    SELECT * FROM sales_corrections
    WHERE correction_type IN ('replace', 'void')
    QUALIFY row_number()
        OVER (PARTITION BY transaction_id ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT *, false AS corrected FROM ${sales_clean} ANTI JOIN deciding USING (transaction_id)
UNION ALL BY NAME
SELECT
    * EXCLUDE (correction_id, issued_at, correction_type)
        REPLACE (${filled_discount} AS discount_pct),
    true AS corrected
FROM deciding
WHERE correction_type = 'replace' AND quantity > 0
