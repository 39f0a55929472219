-- The four headline figures.
SELECT
    coalesce(sum(total_revenue), 0) AS total_revenue,
    coalesce(sum(gross_margin), 0) / nullif(sum(total_revenue), 0) AS gross_margin_pct,
    (SELECT count(*) FROM ${sales_clean}) AS total_transactions,
    (SELECT count(*) FROM customers SEMI JOIN ${sales_clean} USING (customer_id))
        AS active_customers
FROM ${revenue_by_category}
