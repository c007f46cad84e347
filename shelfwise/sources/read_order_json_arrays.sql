-- read_order_json_arrays: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH files AS (
  SELECT file_id, store_id, order_date, CAST(json_extract(body, '$[*]') AS VARCHAR[]) AS elements
  FROM landing_files
  WHERE layout = 'array' AND json_valid(body) AND json_type(body) = 'ARRAY'
),
ok AS (
  SELECT * FROM files WHERE len(list_filter(elements, lambda e: json_type(e) <> 'OBJECT')) = 0
),
items AS (
  SELECT file_id, store_id, order_date, generate_subscripts(elements, 1) AS position, unnest(elements) AS e FROM ok
)
SELECT file_id, CAST(position AS BIGINT) AS position, CASE WHEN json_type(e, '$.order_id') = 'VARCHAR' THEN json_extract_string(e, '$.order_id') WHEN json_type(e, '$.order_id') IN ('NULL') OR json_type(e, '$.order_id') IS NULL THEN NULL ELSE CAST(json_extract(e, '$.order_id') AS VARCHAR) END AS order_id, CASE WHEN json_type(e, '$.sku_id') = 'VARCHAR' THEN json_extract_string(e, '$.sku_id') WHEN json_type(e, '$.sku_id') IN ('NULL') OR json_type(e, '$.sku_id') IS NULL THEN NULL ELSE CAST(json_extract(e, '$.sku_id') AS VARCHAR) END AS sku_id, CASE WHEN json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(e, '$.quantity') AS INTEGER) WHEN json_type(e, '$.quantity') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(e, '$.quantity')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(e, '$.quantity')) AS INTEGER) END AS quantity, CASE WHEN json_type(e, '$.order_timestamp') = 'VARCHAR' THEN json_extract_string(e, '$.order_timestamp') WHEN json_type(e, '$.order_timestamp') IN ('NULL') OR json_type(e, '$.order_timestamp') IS NULL THEN NULL ELSE CAST(json_extract(e, '$.order_timestamp') AS VARCHAR) END AS order_timestamp, store_id, order_date
FROM items
