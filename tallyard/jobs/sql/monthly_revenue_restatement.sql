-- Revenue before and after the feed's new lines, for the months that they fall in.
WITH exported AS (SELECT month, sum(amount) AS billed FROM ${clean_lines} GROUP BY ALL),
added AS (
    SELECT
        strftime(${sale_day}, '%Y-%m') AS month,
        count(*) AS new_lines,
        coalesce(sum(net_revenue::DECIMAL(30, 2)), 0) AS billed
    FROM ${new_feed_lines}
    GROUP BY ALL
)
SELECT
    added.month,
    new_lines,
    round(coalesce(exported.billed, 0))::DOUBLE AS revenue_before,
    round(coalesce(exported.billed, 0) + added.billed)::DOUBLE AS revenue_after
FROM added LEFT JOIN exported ON added.month IS NOT DISTINCT FROM exported.month
