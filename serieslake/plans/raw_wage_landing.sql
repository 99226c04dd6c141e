-- Wage landing lines as text rows (DuckDB), for checking the Spark job.
WITH lines AS (
  SELECT file_path, line_no, landed_at,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM landing_lines
  WHERE starts_with(file_path, 'landing/salario-base/')
), cells AS (
  SELECT *, string_split(text, ';') AS cells FROM lines
), heads AS (
  SELECT file_path, cells AS header_cells FROM cells WHERE line_no = 1
)
SELECT c.file_path, c.line_no, c.cells[1] AS data, nullif(c.cells[2], '') AS value,
       h.header_cells[2] AS header, c.landed_at
FROM cells c JOIN heads h USING (file_path)
WHERE c.line_no <> 1 AND c.text <> ''
