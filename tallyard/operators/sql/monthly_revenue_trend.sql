-- Revenue per month in whole units; undated lines form the null month.
SELECT month, round(sum(amount))::DOUBLE AS revenue
FROM ${clean_lines}
GROUP BY ALL
ORDER BY month NULLS FIRST
