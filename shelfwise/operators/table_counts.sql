-- table_counts: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT 'orders_raw' AS name, CAST(count(*) AS BIGINT) AS row_count FROM store_orders
UNION ALL SELECT 'orders_raw_date', CAST(count(*) AS BIGINT) FROM store_orders WHERE order_date = DATE '2025-12-02'
UNION ALL SELECT 'orders_raw_date_store', CAST(count(*) AS BIGINT) FROM store_orders WHERE order_date = DATE '2025-12-02' AND store_id = 'ST00000'
UNION ALL SELECT 'stock_raw', CAST(count(*) AS BIGINT) FROM stock_snapshots
UNION ALL SELECT 'stock_raw_date', CAST(count(*) AS BIGINT) FROM stock_snapshots WHERE file_date = DATE '2025-12-02'
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products
UNION ALL SELECT 'suppliers', CAST(count(*) AS BIGINT) FROM suppliers
UNION ALL SELECT 'product_supplier', CAST(count(*) AS BIGINT) FROM product_supplier
UNION ALL SELECT 'product_supplier_primary', CAST(count(*) AS BIGINT) FROM product_supplier WHERE is_primary
UNION ALL SELECT 'safety_stock', CAST(count(*) AS BIGINT) FROM safety_stock
UNION ALL SELECT 'orders_clean', CAST(count(*) AS BIGINT) FROM store_orders WHERE sku_id IS NOT NULL
UNION ALL SELECT 'stock_clean', CAST(count(*) AS BIGINT) FROM stock_snapshots WHERE snapshot_date IS NOT NULL AND sku_id IS NOT NULL
