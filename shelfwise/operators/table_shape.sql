-- table_shape: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT 'store_orders' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM store_orders) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'store_orders') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'store_orders') AS column_names
UNION ALL
SELECT 'stock_snapshots' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM stock_snapshots) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'stock_snapshots') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'stock_snapshots') AS column_names
UNION ALL
SELECT 'products' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM products) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'products') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'products') AS column_names
UNION ALL
SELECT 'suppliers' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM suppliers) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'suppliers') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'suppliers') AS column_names
UNION ALL
SELECT 'product_supplier' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM product_supplier) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'product_supplier') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'product_supplier') AS column_names
UNION ALL
SELECT 'safety_stock' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM safety_stock) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = 'safety_stock') AS column_count,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'safety_stock') AS column_names
