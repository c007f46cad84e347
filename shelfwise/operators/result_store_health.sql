-- result_store_health: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT 'supplier_orders' AS table_name, true AS "exists",
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'placed_orders')
         = 'order_date,supplier_id,order_id,sku_id,quantity,status,generated_at' AS structure_ok,
       (SELECT CAST(count(*) AS BIGINT) FROM placed_orders) AS row_count,
       (SELECT count(*) = count(DISTINCT (order_date, supplier_id, sku_id)) AND count(*) FILTER (WHERE order_date IS NULL OR supplier_id IS NULL OR sku_id IS NULL) = 0 FROM placed_orders) AS key_ok
UNION ALL
SELECT 'demand_calculations', true,
       (SELECT string_agg(column_name, ',' ORDER BY ordinal_position) FROM information_schema.columns WHERE table_name = 'demand_history')
         = 'calculation_date,sku_id,total_demand,available_stock,net_demand,final_order_quantity,calculated_at',
       (SELECT CAST(count(*) AS BIGINT) FROM demand_history),
       (SELECT count(*) = count(DISTINCT (calculation_date, sku_id)) AND count(*) FILTER (WHERE calculation_date IS NULL OR sku_id IS NULL) = 0 FROM demand_history)
