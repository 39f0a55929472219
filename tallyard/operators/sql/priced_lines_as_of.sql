-- The prices and amounts of dated order lines.
SELECT * EXCLUDE (customer_id, discount_pct) FROM ${sales_priced_as_of}
