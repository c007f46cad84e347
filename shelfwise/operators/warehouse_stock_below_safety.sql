WITH rows_once AS (
  SELECT DISTINCT snapshot_date, warehouse_id, sku_id, available_stock, reserved_stock, safety_stock, file_date
  FROM stock_snapshots WHERE sku_id <> ''
), typed AS (
  SELECT file_date, warehouse_id, sku_id,
    CASE WHEN regexp_full_match(trim(available_stock), '[+-]?[0-9]+') THEN try_cast(trim(available_stock) AS BIGINT) END
    - CASE WHEN regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+') THEN try_cast(trim(reserved_stock) AS BIGINT) END AS free
  FROM rows_once
), totals AS (
  SELECT file_date, warehouse_id, sku_id, sum(free)::BIGINT AS free_stock FROM typed WHERE free IS NOT NULL GROUP BY ALL
), levels AS (
  SELECT sku_id, warehouse_id, max(safety_stock_level) AS safety_level FROM safety_stock GROUP BY ALL
)
SELECT file_date, warehouse_id, sku_id, free_stock, safety_level, safety_level - free_stock AS shortage
FROM totals JOIN levels USING (sku_id, warehouse_id) WHERE free_stock < safety_level
