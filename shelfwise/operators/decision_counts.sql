-- decision_counts: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH demand AS (
  SELECT sku_id, CAST(sum(quantity) AS BIGINT) AS total_demand, CAST(count(*) AS BIGINT) AS order_count
  FROM store_orders
  WHERE order_date = DATE '2025-12-02' AND sku_id IS NOT NULL AND sku_id <> ''
  GROUP BY sku_id
  HAVING sum(quantity) > 0
),
stock_day AS (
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
),
catalog AS (
  SELECT l.sku_id, l.supplier_id, p.product_name, s.supplier_name, p.unit_price,
         CAST(CASE WHEN p.pack_size >= 1 THEN p.pack_size ELSE 1 END AS INTEGER) AS pack_size,
         CAST(COALESCE(p.min_order_quantity, 0) AS INTEGER) AS min_order_quantity,
         CAST(COALESCE(l.lead_time_days, 7) AS INTEGER) AS lead_time_days
  FROM product_supplier l
  JOIN products p ON p.sku_id = l.sku_id
  JOIN suppliers s ON s.supplier_id = l.supplier_id
  WHERE l.is_primary
),
one_supplier AS (
  SELECT sku_id, supplier_id, product_name, supplier_name, unit_price, pack_size, min_order_quantity, lead_time_days,
         primary_count
  FROM (
    SELECT *, CAST(count(*) OVER (PARTITION BY sku_id) AS BIGINT) AS primary_count,
           row_number() OVER (PARTITION BY sku_id ORDER BY supplier_id DESC) AS rn
    FROM catalog
  ) WHERE rn = 1
),
demanded AS (
  SELECT d.sku_id, d.total_demand AS demand,
         CAST(CASE WHEN COALESCE(st.usable_rows, 0) > 0 THEN st.available_sum ELSE 50 END AS BIGINT) AS available_stock,
         CAST(CASE WHEN COALESCE(st.usable_rows, 0) > 0 THEN st.reserved_sum ELSE 0 END AS BIGINT) AS reserved_stock,
         CAST(COALESCE(CASE WHEN COALESCE(st.usable_rows, 0) > 0 THEN st.safety_sum END, ms.master_safety, 10) AS BIGINT) AS safety_stock,
         COALESCE(st.usable_rows, 0) = 0 AS stock_defaulted,
         CAST(COALESCE(st.warehouses, 0) AS BIGINT) AS warehouses
  FROM demand d
  LEFT JOIN stock_totals st ON st.sku_id = d.sku_id
  LEFT JOIN master_safety ms ON ms.sku_id = d.sku_id
),
inputs AS (
  SELECT x.*, c.supplier_id, c.product_name, c.supplier_name, c.unit_price, c.pack_size, c.min_order_quantity,
         c.lead_time_days, c.primary_count, c.supplier_id IS NOT NULL AS evaluated,
         x.available_stock - x.reserved_stock AS free_stock,
         greatest(0, x.demand + x.safety_stock - (x.available_stock - x.reserved_stock)) AS net_demand
  FROM demanded x
  LEFT JOIN one_supplier c ON c.sku_id = x.sku_id
),
decided AS (
  SELECT *, evaluated AND net_demand > 0 AS needs_order,
         CASE WHEN NOT evaluated THEN NULL
              WHEN net_demand > 0 THEN CAST(greatest(((net_demand + pack_size - 1) // pack_size) * pack_size, min_order_quantity) AS BIGINT)
              ELSE CAST(0 AS BIGINT) END AS order_quantity
  FROM inputs
)
SELECT DATE '2025-12-02' AS order_date, CAST(count(*) AS BIGINT) AS evaluated,
       CAST(count(*) FILTER (WHERE needs_order) AS BIGINT) AS to_order,
       CAST(count(*) FILTER (WHERE NOT needs_order) AS BIGINT) AS not_to_order
FROM decided WHERE evaluated
