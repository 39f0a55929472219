-- An example of an analyst's own script; copy it, edit it and run it with "tallyard script".
/* It asks who buys at a discount; when stock ran low; and how large the catalogue is. */

drop table if exists discounted_lines;

create table discounted_lines using parquet as
select distinct * from sales_raw
-- NaN compares as greater than any number; it means that no discount was recorded.
where quantity > 0 and discount_pct > 0 and not isnan(discount_pct);

-- name: discounted_units
with bought as (select customer_id, sum(quantity) as units from discounted_lines group by all)
select customer_id, city, units from bought join customers using (customer_id) order by customer_id;

-- name: low_stock_by_month
select month, count_if(closing_stock < reorder_level) as low_products
from inventory
group by month
order by month;

-- Quoted text may hold anything, and the last statement needs no semicolon.
select "it's; --done" as note, count(*) as product_count from products
