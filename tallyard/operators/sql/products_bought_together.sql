-- Each product's ten commonest partners in what one customer bought on one day.
WITH items AS (
    SELECT DISTINCT (customer_id, sale_day) AS basket, product_id
    FROM ${dated_lines} JOIN products USING (product_id) JOIN customers USING (customer_id)
    WHERE customer_type IS DISTINCT FROM 'Counter Sales'
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT
    one.product_id,
    row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id)
        AS partner_rank,
    other.product_id AS partner_id,
    count(*) AS basket_count,
    count(*) / one.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT basket) FROM items)) AS lift
FROM counted AS one JOIN counted AS other USING (basket)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.baskets, other.baskets
QUALIFY partner_rank <= 10
