-- Mean monthly revenue of each trading season, to the cent.
SELECT
    ${season} AS season,
    count(*) AS months,
    sign(sum(revenue)) * ((200 * abs(sum(revenue)) + count(*)) // (2 * count(*))) / 100
        AS avg_monthly_revenue
FROM ${rounded_months}
GROUP BY season
