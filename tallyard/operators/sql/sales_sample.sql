-- The first hundred clean lines, ordered by all their columns.
SELECT * FROM ${sales_clean} ORDER BY ALL NULLS FIRST LIMIT 100
