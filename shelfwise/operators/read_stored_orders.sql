-- read_stored_orders: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT * FROM placed_orders WHERE order_date = DATE '2025-11-30'
