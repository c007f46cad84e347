-- supplier_order_history: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT supplier_id, order_date, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE status = 'SENT') AS BIGINT) AS sent,
       min(generated_at) AS first_generated_at, max(generated_at) AS last_generated_at
FROM placed_orders GROUP BY supplier_id, order_date
