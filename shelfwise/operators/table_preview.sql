-- table_preview: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT sku_id, product_name, category, unit_price, pack_size, min_order_quantity, created_at
FROM products
ORDER BY sku_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST, unit_price NULLS FIRST,
         pack_size NULLS FIRST, min_order_quantity NULLS FIRST, created_at NULLS FIRST
LIMIT 5
