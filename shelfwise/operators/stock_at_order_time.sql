-- Every order line with the latest snapshot of its SKU up to the day it was placed.
WITH
stock_rows AS (
  SELECT DISTINCT file_date, snapshot_date, warehouse_id, sku_id, available_stock, reserved_stock, safety_stock
  FROM stock_snapshots WHERE sku_id <> ''
), stock_typed AS (
  SELECT file_date, sku_id,
         CASE WHEN regexp_full_match(trim(available_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(available_stock) AS BIGINT) END AS a,
         CASE WHEN regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(reserved_stock) AS BIGINT) END AS r,
         CASE WHEN regexp_full_match(trim(safety_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(safety_stock) AS BIGINT) END AS s
  FROM stock_rows
), master_safety AS (
  SELECT sku_id, sum(safety_stock_level) AS level FROM safety_stock GROUP BY sku_id
), known AS (
  SELECT file_date, sku_id, sum(a) - sum(r) AS free_stock, coalesce(sum(s), any_value(level), 10) AS safety
  FROM stock_typed LEFT JOIN master_safety USING (sku_id)
  WHERE a IS NOT NULL AND r IS NOT NULL GROUP BY file_date, sku_id
), lines AS (
  SELECT *, coalesce(CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?')
                     THEN TRY_CAST(replace(regexp_replace(order_timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END::DATE, order_date) AS placed_on
  FROM store_orders WHERE sku_id <> ''
)
SELECT order_id, store_id, l.sku_id, quantity, placed_on, k.file_date AS stock_date, k.free_stock::BIGINT AS free_stock
FROM lines l ASOF LEFT JOIN known k ON l.sku_id = k.sku_id AND l.placed_on >= k.file_date
