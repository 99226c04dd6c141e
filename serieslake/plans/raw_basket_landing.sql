-- Basket landing lines as text rows, one per line and header column (DuckDB).
WITH lines AS (
  SELECT file_path, line_no, landed_at,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM landing_lines
  WHERE starts_with(file_path, 'landing/cesta-essencial/')
), cells AS (
  SELECT *, string_split(text, ';') AS cells FROM lines
), heads AS (
  SELECT file_path, unnest(header_cells[2:]) AS series_header,
         generate_subscripts(header_cells[2:], 1) + 1 AS pos
  FROM (SELECT file_path, cells AS header_cells FROM cells WHERE line_no = 1)
)
SELECT c.file_path, c.line_no, c.cells[1] AS data, h.series_header,
       nullif(CASE WHEN len(c.cells) >= h.pos THEN c.cells[h.pos] END, '') AS cell, c.landed_at
FROM cells c JOIN heads h USING (file_path)
WHERE c.line_no <> 1 AND c.text <> ''
