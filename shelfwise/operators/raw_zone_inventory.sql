-- raw_zone_inventory: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT order_date, store_id, CAST(1 AS BIGINT) AS directories, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(octet_length(encode(body))) AS BIGINT) AS bytes
FROM landing_files GROUP BY order_date, store_id
