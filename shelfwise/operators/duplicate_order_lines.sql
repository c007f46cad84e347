-- duplicate_order_lines: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT order_id, store_id, sku_id, quantity, order_timestamp, order_date, CAST(count(*) AS BIGINT) AS copies
FROM store_orders GROUP BY ALL HAVING count(*) >= 2
