-- stock_per_sku_last: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH day AS (
  SELECT * FROM stock_snapshots
  WHERE file_date = DATE '2025-12-02' AND sku_id IS NOT NULL AND sku_id <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY warehouse_id DESC,
         available_stock DESC NULLS LAST, reserved_stock DESC NULLS LAST, safety_stock DESC NULLS LAST) AS rn
  FROM day
),
picked AS (
  SELECT sku_id, warehouse_id, CASE WHEN regexp_full_match(trim(available_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(available_stock) AS BIGINT) END AS a, CASE WHEN regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(reserved_stock) AS BIGINT) END AS r, CASE WHEN regexp_full_match(trim(safety_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(safety_stock) AS BIGINT) END AS s
  FROM ranked WHERE rn = 1
)
SELECT sku_id, warehouse_id,
       CAST(CASE WHEN a IS NULL OR r IS NULL THEN 50 ELSE a END AS BIGINT) AS available_stock,
       CAST(CASE WHEN a IS NULL OR r IS NULL THEN 0 ELSE r END AS BIGINT) AS reserved_stock,
       CAST(CASE WHEN a IS NULL OR r IS NULL THEN 10 ELSE COALESCE(s, 10) END AS BIGINT) AS safety_stock,
       (a IS NULL OR r IS NULL) AS stock_defaulted
FROM picked
