-- The ten best products of the seven days that end on each day.
WITH in_windows AS (
    SELECT *, sale_day + unnest(range(7))::INTEGER AS window_end
    FROM ${feed_lines} SEMI JOIN products USING (product_id)
    WHERE sale_day IS NOT NULL
)
SELECT
    window_end,
    row_number() OVER (PARTITION BY window_end ORDER BY coalesce(sum(amount), 0) DESC, product_id)
        AS revenue_rank,
    product_id,
    sum(quantity)::BIGINT AS units_sold,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM in_windows
GROUP BY window_end, product_id
QUALIFY revenue_rank <= 10
