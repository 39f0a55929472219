-- What each discount level sells, gives away and leaves as margin in each category.
SELECT
    category,
    discount_pct,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DOUBLE AS revenue,
    sum(lines.unit_price * quantity - amount)::DOUBLE AS discount_given,
    sum(amount - total_cost)::DOUBLE AS gross_margin,
    100 * gross_margin / nullif(revenue, 0) AS margin_pct
FROM ${clean_lines} AS lines JOIN products USING (product_id)
WHERE lines.unit_price IS NOT NULL AND amount IS NOT NULL AND total_cost IS NOT NULL
GROUP BY category, discount_pct
