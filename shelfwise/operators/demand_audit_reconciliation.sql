-- demand_audit_reconciliation: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH recomputed AS (
  SELECT order_date, sku_id, sum(quantity) AS total
  FROM store_orders WHERE sku_id IS NOT NULL AND sku_id <> ''
  GROUP BY order_date, sku_id HAVING sum(quantity) > 0
)
SELECT h.calculation_date, h.sku_id, CAST(h.total_demand AS BIGINT) AS stored_demand,
       CAST(r.total AS BIGINT) AS recomputed_demand, CAST(h.total_demand - r.total AS BIGINT) AS difference,
       COALESCE(h.total_demand = r.total, false) AS matches
FROM demand_history h LEFT JOIN recomputed r ON r.order_date = h.calculation_date AND r.sku_id = h.sku_id
