-- master_constraint_violations: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT 'products' AS table_name, 'sku_id' AS column_name, 'PK_DUPLICATE' AS rule, sku_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM products WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING count(*) > 1
UNION ALL
SELECT 'products', 'sku_id', 'PK_NULL', NULL, CAST(count(*) AS BIGINT) FROM products WHERE sku_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'suppliers', 'supplier_id', 'PK_DUPLICATE', supplier_id, CAST(count(*) AS BIGINT) FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'suppliers', 'supplier_id', 'PK_NULL', NULL, CAST(count(*) AS BIGINT) FROM suppliers WHERE supplier_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'product_supplier', 'sku_id,supplier_id', 'UNIQUE_DUPLICATE', concat_ws('|', sku_id, supplier_id), CAST(count(*) AS BIGINT) FROM product_supplier GROUP BY sku_id, supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'safety_stock', 'sku_id,warehouse_id', 'UNIQUE_DUPLICATE', concat_ws('|', sku_id, warehouse_id), CAST(count(*) AS BIGINT) FROM safety_stock GROUP BY sku_id, warehouse_id HAVING count(*) > 1
UNION ALL
SELECT 'product_supplier', 'sku_id', 'FK_MISSING', sku_id, CAST(count(*) AS BIGINT) FROM product_supplier WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL) GROUP BY sku_id
UNION ALL
SELECT 'product_supplier', 'supplier_id', 'FK_MISSING', supplier_id, CAST(count(*) AS BIGINT) FROM product_supplier WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL) GROUP BY supplier_id
UNION ALL
SELECT 'safety_stock', 'sku_id', 'FK_MISSING', sku_id, CAST(count(*) AS BIGINT) FROM safety_stock WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL) GROUP BY sku_id
UNION ALL
SELECT 'products', 'sku_id', 'LENGTH', sku_id, CAST(count(*) AS BIGINT) FROM products WHERE length(sku_id) > 50 GROUP BY sku_id
UNION ALL
SELECT 'products', 'product_name', 'LENGTH', product_name, CAST(count(*) AS BIGINT) FROM products WHERE length(product_name) > 255 GROUP BY product_name
UNION ALL
SELECT 'products', 'category', 'LENGTH', category, CAST(count(*) AS BIGINT) FROM products WHERE length(category) > 100 GROUP BY category
UNION ALL
SELECT 'suppliers', 'supplier_id', 'LENGTH', supplier_id, CAST(count(*) AS BIGINT) FROM suppliers WHERE length(supplier_id) > 20 GROUP BY supplier_id
UNION ALL
SELECT 'suppliers', 'supplier_name', 'LENGTH', supplier_name, CAST(count(*) AS BIGINT) FROM suppliers WHERE length(supplier_name) > 255 GROUP BY supplier_name
UNION ALL
SELECT 'product_supplier', 'sku_id', 'LENGTH', sku_id, CAST(count(*) AS BIGINT) FROM product_supplier WHERE length(sku_id) > 50 GROUP BY sku_id
UNION ALL
SELECT 'product_supplier', 'supplier_id', 'LENGTH', supplier_id, CAST(count(*) AS BIGINT) FROM product_supplier WHERE length(supplier_id) > 20 GROUP BY supplier_id
UNION ALL
SELECT 'safety_stock', 'sku_id', 'LENGTH', sku_id, CAST(count(*) AS BIGINT) FROM safety_stock WHERE length(sku_id) > 50 GROUP BY sku_id
UNION ALL
SELECT 'safety_stock', 'warehouse_id', 'LENGTH', warehouse_id, CAST(count(*) AS BIGINT) FROM safety_stock WHERE length(warehouse_id) > 20 GROUP BY warehouse_id
