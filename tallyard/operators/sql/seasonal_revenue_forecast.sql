-- A forecast per category from one level per season and one shared slope.
WITH series AS (
    SELECT
        *,
        ${season} AS season,
        revenue::DOUBLE AS y,
        date_diff('month', max(month_start) OVER (), month_start) AS x
    FROM ${category_months}
),
centred AS (
    SELECT *, avg(x) OVER same_season AS mean_x, avg(y) OVER same_season AS mean_y
    FROM series
    WINDOW same_season AS (PARTITION BY category, season)
),
fits AS (
    SELECT
        category,
        max(month_start) AS last_month,
        if(count(*) >= 12, regr_slope(y - mean_y, x - mean_x), NULL) AS slope,
        unnest([1, 2, 3]) AS ahead
    FROM centred
    GROUP BY category
),
targets AS (SELECT *, last_month + to_months(ahead) AS month_start FROM fits),
levels AS (SELECT DISTINCT category, season, mean_x, mean_y FROM centred)
SELECT
    targets.category,
    strftime(month_start, '%Y-%m') AS month,
    mean_y + slope * (ahead - mean_x) AS forecast_revenue
FROM targets LEFT JOIN levels
    ON targets.category IS NOT DISTINCT FROM levels.category AND levels.season = ${season}
