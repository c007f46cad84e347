-- Runs of known dates with free stock below safety stock, and the demand inside them.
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
), marked AS (
  SELECT *, free_stock < safety AS short, lead(file_date) OVER w AS next_date,
         row_number() OVER w - row_number() OVER (PARTITION BY sku_id, free_stock < safety ORDER BY file_date) AS run
  FROM known WINDOW w AS (PARTITION BY sku_id ORDER BY file_date)
), periods AS (
  SELECT sku_id, min(file_date) AS first_date, max(file_date) AS last_date, count(*) AS short_dates, max(next_date) AS recovered_on
  FROM marked WHERE short GROUP BY sku_id, run
), demand AS (
  SELECT order_date, sku_id, sum(quantity) AS total FROM store_orders WHERE sku_id <> '' GROUP BY ALL HAVING sum(quantity) > 0
)
SELECT p.sku_id, first_date, last_date, short_dates, CASE WHEN recovered_on > last_date THEN recovered_on END AS recovered_on,
       coalesce((SELECT sum(total) FROM demand d WHERE d.sku_id = p.sku_id AND order_date BETWEEN first_date AND last_date), 0)::BIGINT AS units
FROM periods p
