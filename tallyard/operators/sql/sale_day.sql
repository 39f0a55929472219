-- A line's day of sale; null unless its date is a real day written exactly yyyy-MM-dd.
CASE
    WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
    THEN try_cast(date AS DATE)
END
