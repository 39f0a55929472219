-- The trading season of a row's month.
CASE
    WHEN month(month_start) BETWEEN 3 AND 5 THEN 'pre_monsoon'
    WHEN month(month_start) BETWEEN 7 AND 8 THEN 'monsoon'
    WHEN month(month_start) BETWEEN 10 AND 11 THEN 'festive'
    ELSE 'base'
END
