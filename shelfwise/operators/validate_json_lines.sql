-- validate_json_lines: expected result in DuckDB SQL over the input tables, with the default parameters.
WITH files AS (
  SELECT file_id, path, CASE WHEN body = '' THEN [] ELSE string_split(regexp_replace(body, '\n$', ''), chr(10)) END AS pieces
  FROM landing_files WHERE layout = 'lines'
),
lines AS (
  SELECT file_id, path, generate_subscripts(pieces, 1) AS line_no, unnest(pieces) AS line FROM files
),
per_file AS (
  SELECT file_id, count(*) AS lines, min(CASE WHEN NOT json_valid(line) OR trim(line) = '' THEN line_no END) AS first_bad_line
  FROM lines GROUP BY file_id
)
SELECT f.file_id, f.path, CAST(COALESCE(p.lines, 0) AS BIGINT) AS lines, CAST(p.first_bad_line AS BIGINT) AS first_bad_line,
       p.first_bad_line IS NULL AS clean
FROM files f LEFT JOIN per_file p USING (file_id)
