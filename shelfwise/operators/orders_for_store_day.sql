-- orders_for_store_day: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT order_id, store_id, sku_id, quantity, order_timestamp, order_date FROM store_orders WHERE order_date = DATE '2025-12-02' AND store_id = 'ST00000'
