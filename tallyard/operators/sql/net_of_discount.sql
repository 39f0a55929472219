-- Price times quantity less the discount, rounded to the cent with halves to even.
SELECT (mills // 10 + CASE
    WHEN abs(mills % 10) > 5 OR (abs(mills % 10) = 5 AND (mills // 10) % 2 <> 0) THEN sign(mills)
    ELSE 0
END) / 100
FROM (SELECT unit_price::HUGEINT * quantity * (1000 - (10 * ${filled_discount})::BIGINT) AS mills)
