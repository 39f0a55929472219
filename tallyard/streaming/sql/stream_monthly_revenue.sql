-- Clean feed lines and their revenue per month of sale.
SELECT month, count(*) AS line_count, round(sum(amount))::DOUBLE AS revenue
FROM ${feed_lines}
GROUP BY ALL
