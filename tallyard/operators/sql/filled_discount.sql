-- A line's discount, with a missing one counted as none.
CASE WHEN discount_pct IS NULL OR isnan(discount_pct) THEN 0 ELSE discount_pct END
