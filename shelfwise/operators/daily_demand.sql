-- daily_demand: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH demand AS (
  SELECT sku_id, CAST(sum(quantity) AS BIGINT) AS total_demand, CAST(count(*) AS BIGINT) AS order_count
  FROM store_orders
  WHERE order_date = DATE '2025-12-02' AND sku_id IS NOT NULL AND sku_id <> ''
  GROUP BY sku_id
  HAVING sum(quantity) > 0
)
SELECT sku_id, total_demand, order_count FROM demand
