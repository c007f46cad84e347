-- primary_supplier_report: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT l.sku_id, l.supplier_id, p.product_name, s.supplier_name, l.lead_time_days
FROM product_supplier l
JOIN products p ON p.sku_id = l.sku_id
JOIN suppliers s ON s.supplier_id = l.supplier_id
WHERE l.is_primary
ORDER BY l.sku_id, l.supplier_id
LIMIT 10
