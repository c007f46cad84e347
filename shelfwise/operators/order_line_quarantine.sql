-- order_line_quarantine: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH day AS (
  SELECT o.*, o.sku_id IN (SELECT sku_id FROM products WHERE sku_id IS NOT NULL) AS known
  FROM store_orders o WHERE o.order_date = DATE '2025-12-02'
),
tagged AS (
  SELECT order_id, store_id, sku_id, quantity, order_timestamp, order_date,
         list_filter([
           CASE WHEN sku_id IS NULL THEN 'NULL_SKU' END,
           CASE WHEN sku_id = '' THEN 'EMPTY_SKU' END,
           CASE WHEN sku_id <> '' AND NOT known THEN 'UNKNOWN_SKU' END,
           CASE WHEN quantity IS NULL THEN 'NULL_QUANTITY' END,
           CASE WHEN quantity <= 0 THEN 'NON_POSITIVE_QUANTITY' END,
           CASE WHEN CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?') THEN TRY_CAST(replace(regexp_replace(order_timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END IS NULL THEN 'BAD_TIMESTAMP' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM day
)
SELECT * FROM tagged WHERE len(reasons) > 0
