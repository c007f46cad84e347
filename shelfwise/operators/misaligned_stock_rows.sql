-- misaligned_stock_rows: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT snapshot_date, warehouse_id, sku_id, available_stock, reserved_stock, safety_stock, file_date
FROM stock_snapshots WHERE file_date = DATE '2025-12-02' AND starts_with(reserved_stock, 'SKU')
