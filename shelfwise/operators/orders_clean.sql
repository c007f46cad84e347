-- orders_clean: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT order_id, store_id, sku_id, quantity, CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?') THEN TRY_CAST(replace(regexp_replace(order_timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS order_timestamp, order_date
FROM store_orders WHERE sku_id IS NOT NULL
