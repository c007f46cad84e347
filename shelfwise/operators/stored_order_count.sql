-- stored_order_count: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT DATE '2025-11-30' AS order_date, CAST(count(*) AS BIGINT) AS stored_lines,
       CAST(count(DISTINCT supplier_id) AS BIGINT) AS suppliers
FROM placed_orders WHERE order_date = DATE '2025-11-30'
