-- one_supplier_per_sku: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH catalog AS (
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
)
SELECT * FROM one_supplier
