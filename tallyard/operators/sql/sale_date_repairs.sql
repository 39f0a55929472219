-- The malformed dates of clean lines, with the first reading of each that gives a real day.
WITH undated AS (
    SELECT
        date,
        count(*) AS line_count,
        coalesce(sum(amount), 0)::DOUBLE AS revenue,
        translate(regexp_extract(ltrim(date, ' '), '^[^ T]*'), '/.', '--') AS digits
    FROM ${clean_lines}
    WHERE sale_day IS NULL
    GROUP BY date
),
candidates AS (
    SELECT
        *,
        unnest(['year_month_day', 'year_day_month', 'day_month_year', 'month_day_year']) AS name,
        unnest([1, 2, 3, 4]) AS preference,
        unnest([
            try_strptime(digits, '%Y-%m-%d'), try_strptime(digits, '%Y-%d-%m'),
            try_strptime(digits, '%d-%m-%Y'), try_strptime(digits, '%m-%d-%Y')
        ])::DATE AS parsed
    FROM undated
),
readings AS (
    SELECT *, if(digits SIMILAR TO '[-0-9]+' AND year(parsed) >= 1000, parsed, NULL) AS day
    FROM candidates
)
SELECT
    date,
    line_count,
    revenue,
    arg_min(name, preference) FILTER (day IS NOT NULL) AS reading,
    arg_min(day, preference) AS suggested_day,
    count(DISTINCT day) > 1 AS ambiguous
FROM readings
GROUP BY ALL
