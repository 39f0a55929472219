-- The warehouse statement, with each row's distance in months from its latest month.
SELECT
    *,
    (month || '-01')::DATE AS month_start,
    date_diff('month', month_start, (max(month) OVER () || '-01')::DATE) AS age
FROM inventory
