-- The latest count of each listed product, with its sales of the last three months.
WITH recent AS (
    SELECT *, sum(greatest(coalesce(sold, 0), 0)) OVER (PARTITION BY product_id)::BIGINT AS sold_3m
    FROM ${aged_inventory}
    WHERE age < 3
)
SELECT * FROM recent JOIN products USING (product_id) WHERE age = 0
