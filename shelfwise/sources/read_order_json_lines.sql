-- read_order_json_lines: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH files AS (
  SELECT file_id, store_id, order_date, CASE WHEN body = '' THEN [] ELSE string_split(regexp_replace(body, '\n$', ''), chr(10)) END AS pieces
  FROM landing_files WHERE layout = 'lines'
),
lines AS (
  SELECT file_id, store_id, order_date, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line FROM files
)
SELECT file_id, CAST(line_no AS BIGINT) AS line_no, CASE WHEN json_type(line, '$.order_id') = 'VARCHAR' THEN json_extract_string(line, '$.order_id') WHEN json_type(line, '$.order_id') IN ('NULL') OR json_type(line, '$.order_id') IS NULL THEN NULL ELSE CAST(json_extract(line, '$.order_id') AS VARCHAR) END AS order_id, CASE WHEN json_type(line, '$.sku_id') = 'VARCHAR' THEN json_extract_string(line, '$.sku_id') WHEN json_type(line, '$.sku_id') IN ('NULL') OR json_type(line, '$.sku_id') IS NULL THEN NULL ELSE CAST(json_extract(line, '$.sku_id') AS VARCHAR) END AS sku_id, CASE WHEN json_type(line, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(line, '$.quantity') AS INTEGER) WHEN json_type(line, '$.quantity') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(line, '$.quantity')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(line, '$.quantity')) AS INTEGER) END AS quantity, CASE WHEN json_type(line, '$.order_timestamp') = 'VARCHAR' THEN json_extract_string(line, '$.order_timestamp') WHEN json_type(line, '$.order_timestamp') IN ('NULL') OR json_type(line, '$.order_timestamp') IS NULL THEN NULL ELSE CAST(json_extract(line, '$.order_timestamp') AS VARCHAR) END AS order_timestamp, store_id, order_date
FROM lines
WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
