-- Checks the raw sales, rebuilds the clean table and answers the six standing business questions.
--
-- Spark SQL on sales_raw, products, customers and inventory. The clean table and the totals that
-- two answers share go to a new folder, so nothing that an earlier run left behind is read.
-- A name line opens each statement.

-- name: bad_quantities
SELECT count_if(quantity <= 0) AS bad_quantity_rows
FROM sales_raw;

-- name: missing_discounts
SELECT count_if(discount_pct IS NULL OR isnan(discount_pct)) AS missing_discount_rows
FROM sales_raw;

-- name: find_repeated_ids
INSERT OVERWRITE DIRECTORY '${new_folder}/repeated_ids' USING parquet
SELECT transaction_id, count(*) AS occurrences
FROM sales_raw
GROUP BY transaction_id
HAVING count(*) > 1;

-- name: define_repeated_ids
CREATE TEMPORARY VIEW repeated_ids USING parquet OPTIONS (path '${new_folder}/repeated_ids');

-- name: duplicate_transactions
SELECT * FROM repeated_ids;

-- name: drop_clean_table
DROP TABLE IF EXISTS sales_clean;

-- name: build_clean_table
CREATE TABLE sales_clean USING parquet LOCATION '${new_folder}/sales_clean' AS
FROM sales_raw
|> WHERE quantity > 0
|> SET discount_pct = if(discount_pct IS NULL OR isnan(discount_pct), 0D, discount_pct)
|> SELECT DISTINCT *;

-- name: define_exact_amounts
-- Doubles add up differently from run to run, so every report sums these decimals.
CREATE OR REPLACE VIEW sales_amounts AS
SELECT *, CAST(net_revenue AS DECIMAL(26, 2)) AS billed, billed - total_cost AS earned
FROM sales_clean;

-- name: total_per_product
-- Lines are totalled before they meet a master, so that a best seller reaches the join as one row.
INSERT OVERWRITE DIRECTORY '${new_folder}/product_totals' USING parquet
SELECT product_id, sum(quantity) AS units_sold, sum(billed) AS billed, sum(earned) AS earned
FROM sales_amounts
WHERE product_id IS NOT NULL
GROUP BY ALL;

-- name: define_product_totals
CREATE TEMPORARY VIEW product_totals USING parquet OPTIONS (path '${new_folder}/product_totals');

-- name: total_per_customer
INSERT OVERWRITE DIRECTORY '${new_folder}/customer_totals' USING parquet
SELECT customer_id, count(transaction_id) AS ids, sum(billed) AS billed
FROM sales_amounts
WHERE customer_id IS NOT NULL
GROUP BY ALL;

-- name: define_customer_totals
CREATE TEMPORARY VIEW customer_totals USING parquet OPTIONS (path '${new_folder}/customer_totals');

-- name: revenue_by_category
-- Adding half a step before "div" rounds the exact quotient; "/" would round it twice.
WITH per_category AS (
    SELECT category, sum(billed) AS billed, sum(earned) AS earned
    FROM product_totals JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT
    category,
    double(round(billed)) AS total_revenue,
    double(round(earned)) AS gross_margin,
    (2000 * earned + int(sign(earned)) * abs(billed)) div nullif(2 * billed, 0) / 10 AS margin_pct
FROM per_category
ORDER BY total_revenue DESC, category;

-- name: monthly_revenue_trend
-- Lines whose date is not a real day written yyyy-MM-dd form the null month.
SELECT
    CASE
        WHEN date RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'
            AND try_cast(date AS DATE) IS NOT NULL
        THEN left(date, 7)
    END AS month,
    double(round(sum(billed))) AS revenue
FROM sales_amounts
GROUP BY ALL
ORDER BY month;

-- name: top_ten_products
SELECT product_name, category, units_sold, double(round(billed)) AS revenue
FROM product_totals JOIN products USING (product_id)
ORDER BY revenue DESC, product_id
LIMIT 10;

-- name: customer_segment
WITH per_type AS (
    SELECT customer_type, count(*) AS buyers, sum(billed) AS billed
    FROM customer_totals JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    customer_type,
    buyers AS num_customers,
    double(round(billed)) AS revenue,
    double((2 * billed + int(sign(billed)) * buyers) div (2 * buyers)) AS avg_revenue_per_customer
FROM per_type
ORDER BY revenue DESC, customer_type;

-- name: at_risk_inventory
WITH latest_count AS (
    SELECT * FROM inventory
    WHERE month = (SELECT max(month) FROM inventory)
)
SELECT product_id, product_name, category, month, closing_stock, reorder_level
FROM latest_count JOIN products USING (product_id)
WHERE closing_stock < reorder_level
ORDER BY closing_stock, product_id;

-- name: city_performance
-- A line is one transaction unless its id is repeated. Only those lines meet the master: they are
-- taken off their customer's count, and their ids counted once per city. The hint saves a sort.
WITH entries AS (
    SELECT customer_id, billed, ids, NULL AS repeated_id FROM customer_totals
    UNION ALL
    SELECT /*+ SHUFFLE_HASH(repeated_ids) */ customer_id, NULL, -1, transaction_id
    FROM sales_clean SEMI JOIN repeated_ids USING (transaction_id)
),
listed AS (
    SELECT customer_id, city, count(*) AS listings FROM customers GROUP BY ALL
)
SELECT
    city,
    double(round(sum(billed * listings))) AS revenue,
    sum(ids) + count(DISTINCT repeated_id) AS transactions
FROM entries JOIN listed USING (customer_id)
GROUP BY ALL
ORDER BY revenue DESC, city;
