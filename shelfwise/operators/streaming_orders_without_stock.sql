-- Order lines without a usable stock row of their SKU and date.
SELECT order_id, store_id, sku_id, quantity, order_date FROM store_orders o
WHERE sku_id <> '' AND NOT EXISTS (
  SELECT 1 FROM stock_snapshots s WHERE s.sku_id = o.sku_id AND s.file_date = o.order_date
  AND regexp_full_match(trim(available_stock), '[+-]?[0-9]+') AND regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+'))
