WITH expected AS (
  SELECT warehouse_id FROM safety_stock WHERE warehouse_id IS NOT NULL
  UNION SELECT warehouse_id FROM stock_files WHERE warehouse_id IS NOT NULL
), sent AS (
  SELECT file_date, warehouse_id, count(*) AS files,
         sum(len(string_split(rtrim(body, chr(10)), chr(10))) - 1)::BIGINT AS data_rows
  FROM stock_files GROUP BY ALL
)
SELECT d.file_date, e.warehouse_id,
       CASE WHEN s.files IS NULL THEN 'MISSING' WHEN s.data_rows = 0 THEN 'EMPTY' ELSE 'LOADED' END AS status,
       coalesce(s.files, 0) AS files, coalesce(s.data_rows, 0) AS data_rows
FROM (SELECT DISTINCT file_date FROM stock_files WHERE file_date IS NOT NULL) d CROSS JOIN expected e
LEFT JOIN sent s ON s.file_date = d.file_date AND s.warehouse_id = e.warehouse_id
