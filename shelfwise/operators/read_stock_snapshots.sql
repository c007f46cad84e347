-- read_stock_snapshots: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT file_date AS stock_date, CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS snapshot_date, warehouse_id, sku_id,
       CASE WHEN regexp_full_match(trim(available_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(available_stock) AS INTEGER) END AS available_stock, CASE WHEN regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(reserved_stock) AS INTEGER) END AS reserved_stock,
       CASE WHEN regexp_full_match(trim(safety_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(safety_stock) AS INTEGER) END AS safety_stock
FROM stock_snapshots
