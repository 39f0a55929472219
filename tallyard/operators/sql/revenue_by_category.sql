-- Revenue, gross margin and margin percentage per category, highest revenue first.
WITH lines AS ${clean_lines}
SELECT * FROM ${category_report}
ORDER BY total_revenue DESC NULLS LAST, category NULLS FIRST
