-- stock_by_category: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH clean AS (
  SELECT sku_id, CASE WHEN regexp_full_match(trim(available_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(available_stock) AS BIGINT) END AS a, CASE WHEN regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(reserved_stock) AS BIGINT) END AS r, CASE WHEN regexp_full_match(snapshot_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(snapshot_date AS DATE) END AS stock_date
  FROM stock_snapshots WHERE snapshot_date IS NOT NULL AND sku_id IS NOT NULL
)
SELECT p.category, CAST(COALESCE(sum(c.a), 0) AS BIGINT) AS stock_disponible, CAST(COALESCE(sum(c.r), 0) AS BIGINT) AS stock_reserve
FROM clean c JOIN products p ON p.sku_id = c.sku_id
WHERE c.stock_date = DATE '2025-12-02'
GROUP BY p.category
ORDER BY stock_disponible DESC, p.category NULLS FIRST
