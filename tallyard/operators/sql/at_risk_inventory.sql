-- Listed products that closed the latest month below their reorder level, emptiest first.
SELECT product_id, product_name, category, month, closing_stock, reorder_level
FROM ${stock_position}
WHERE reorder_level > closing_stock
ORDER BY closing_stock, product_id
