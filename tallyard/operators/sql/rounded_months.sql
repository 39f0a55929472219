-- The months that have revenue, in whole units, numbered from 0.
SELECT
    month,
    month_start,
    round(sum(amount))::HUGEINT AS revenue,
    row_number() OVER (ORDER BY month_start) - 1 AS position
FROM ${dated_lines}
WHERE amount IS NOT NULL
GROUP BY month, month_start
