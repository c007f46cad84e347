WITH lines AS (
  SELECT file_date, unnest(string_split(rtrim(body, chr(10)), chr(10))[2:]) AS line FROM stock_files
), cells AS (
  SELECT file_date, string_split(replace(line, '"', ''), ',') AS c FROM lines
)
SELECT nullif(c[1], '') AS snapshot_date, nullif(c[2], '') AS warehouse_id, nullif(c[3], '') AS sku_id,
       nullif(c[4], '') AS available_stock, nullif(c[5], '') AS reserved_stock, nullif(c[6], '') AS safety_stock, file_date
FROM cells
