-- Lacking and spare units of a SKU, one by one: the n-th lacking unit comes from the n-th spare one.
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
), gaps AS (
  SELECT file_date, sku_id, warehouse_id, safety_level - free_stock AS gap FROM totals JOIN levels USING (sku_id, warehouse_id) WHERE safety_level <> free_stock
), units AS (
  SELECT file_date, sku_id, warehouse_id, gap > 0 AS lacks, unnest(range(abs(gap)::BIGINT)) AS k FROM gaps
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY file_date, sku_id, lacks ORDER BY warehouse_id, k) AS n FROM units
)
SELECT s.file_date, s.sku_id, s.warehouse_id AS from_warehouse, t.warehouse_id AS to_warehouse, count(*) AS units
FROM numbered s JOIN numbered t ON s.file_date = t.file_date AND s.sku_id = t.sku_id AND s.n = t.n AND NOT s.lacks AND t.lacks GROUP BY ALL
