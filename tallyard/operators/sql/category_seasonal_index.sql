-- How each calendar month compares with the thirteen months centred on it.
WITH centred AS (
    SELECT
        *,
        2 * sum(revenue) OVER (in_order ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
            - lag(revenue, 6) OVER in_order - lead(revenue, 6) OVER in_order AS weighted
    FROM ${category_months}
    WINDOW in_order AS (PARTITION BY category ORDER BY month_start)
)
SELECT
    category,
    month(month_start)::INTEGER AS month_of_year,
    count(*) AS year_count,
    avg(revenue::DOUBLE / (weighted::DOUBLE / 24)) AS seasonal_index
FROM centred
WHERE weighted > 0
GROUP BY ALL
