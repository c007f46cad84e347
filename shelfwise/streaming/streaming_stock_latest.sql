-- streaming_stock_latest: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH usable AS (
  SELECT warehouse_id, sku_id, file_date, CASE WHEN regexp_full_match(trim(available_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(available_stock) AS INTEGER) END AS a, CASE WHEN regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(reserved_stock) AS INTEGER) END AS r
  FROM stock_snapshots WHERE sku_id IS NOT NULL AND sku_id <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY warehouse_id, sku_id ORDER BY file_date DESC, a DESC, r DESC) AS rn
  FROM usable WHERE a IS NOT NULL AND r IS NOT NULL
)
SELECT warehouse_id, sku_id, file_date AS latest_date, a AS available_stock, r AS reserved_stock FROM ranked WHERE rn = 1
