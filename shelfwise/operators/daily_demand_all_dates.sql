-- daily_demand_all_dates: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT order_date, sku_id, CAST(sum(quantity) AS BIGINT) AS total_demand, CAST(count(*) AS BIGINT) AS order_count
FROM store_orders
WHERE sku_id IS NOT NULL AND sku_id <> ''
GROUP BY order_date, sku_id
HAVING sum(quantity) > 0
