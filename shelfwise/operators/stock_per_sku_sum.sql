-- stock_per_sku_sum: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH stock_day AS (
  SELECT DISTINCT snapshot_date, warehouse_id, sku_id, available_stock, reserved_stock, safety_stock
  FROM stock_snapshots
  WHERE file_date = DATE '2025-12-02' AND sku_id IS NOT NULL AND sku_id <> ''
),
stock_typed AS (
  SELECT sku_id, warehouse_id,
         CASE WHEN regexp_full_match(trim(available_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(available_stock) AS BIGINT) END AS a,
         CASE WHEN regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(reserved_stock) AS BIGINT) END AS r,
         CASE WHEN regexp_full_match(trim(safety_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(safety_stock) AS BIGINT) END AS s
  FROM stock_day
),
stock_totals AS (
  SELECT sku_id,
         count(*) FILTER (WHERE a IS NOT NULL AND r IS NOT NULL) AS usable_rows,
         sum(a) FILTER (WHERE a IS NOT NULL AND r IS NOT NULL) AS available_sum,
         sum(r) FILTER (WHERE a IS NOT NULL AND r IS NOT NULL) AS reserved_sum,
         sum(s) FILTER (WHERE a IS NOT NULL AND r IS NOT NULL) AS safety_sum,
         count(DISTINCT warehouse_id) FILTER (WHERE a IS NOT NULL AND r IS NOT NULL) AS warehouses
  FROM stock_typed
  GROUP BY sku_id
),
master_safety AS (
  SELECT sku_id, sum(safety_stock_level) AS master_safety FROM safety_stock GROUP BY sku_id
)
SELECT st.sku_id,
       CAST(CASE WHEN COALESCE(st.usable_rows, 0) > 0 THEN st.available_sum ELSE 50 END AS BIGINT) AS available_stock,
         CAST(CASE WHEN COALESCE(st.usable_rows, 0) > 0 THEN st.reserved_sum ELSE 0 END AS BIGINT) AS reserved_stock,
         CAST(COALESCE(CASE WHEN COALESCE(st.usable_rows, 0) > 0 THEN st.safety_sum END, ms.master_safety, 10) AS BIGINT) AS safety_stock,
         COALESCE(st.usable_rows, 0) = 0 AS stock_defaulted,
         CAST(COALESCE(st.warehouses, 0) AS BIGINT) AS warehouses
FROM stock_totals st
LEFT JOIN master_safety ms ON ms.sku_id = st.sku_id
