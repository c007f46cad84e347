-- approx_top_skus: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH totals AS (
  SELECT sku_id, CAST(sum(quantity) AS BIGINT) AS est_units
  FROM store_orders
  WHERE sku_id IS NOT NULL AND sku_id <> '' AND quantity > 0
  GROUP BY sku_id
)
SELECT CAST(row_number() OVER (ORDER BY est_units DESC, sku_id) AS INTEGER) AS rank, sku_id, est_units
FROM totals
ORDER BY est_units DESC, sku_id
LIMIT 20
