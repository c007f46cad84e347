-- warehouse_stock_profile: expected result in DuckDB SQL over the input tables, with the default parameters.
SELECT warehouse_id,
       CAST(count(DISTINCT CASE WHEN sku_id <> '' THEN sku_id END) AS BIGINT) AS distinct_skus,
       CAST(COALESCE(sum(CASE WHEN regexp_full_match(trim(available_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(available_stock) AS BIGINT) END), 0) AS BIGINT) AS total_available,
       CAST(COALESCE(sum(CASE WHEN regexp_full_match(trim(reserved_stock), '[+-]?[0-9]+') THEN TRY_CAST(trim(reserved_stock) AS BIGINT) END), 0) AS BIGINT) AS total_reserved
FROM stock_snapshots
WHERE file_date = DATE '2025-12-02'
GROUP BY warehouse_id
