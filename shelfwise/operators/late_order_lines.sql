-- late_order_lines: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH t AS (
  SELECT order_date, order_id,
         CASE WHEN CAST(CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?') THEN TRY_CAST(replace(regexp_replace(order_timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS DATE) < order_date
              THEN date_diff('day', CAST(CASE WHEN regexp_full_match(order_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?') THEN TRY_CAST(replace(regexp_replace(order_timestamp, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END AS DATE), order_date) END AS lag
  FROM store_orders
)
SELECT order_date, CAST(count(*) AS BIGINT) AS lines, CAST(count(lag) AS BIGINT) AS late_lines,
       CAST(count(DISTINCT CASE WHEN lag IS NOT NULL THEN order_id END) AS BIGINT) AS late_orders,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM t GROUP BY order_date
