-- Typed wage series from 07/1994 on, latest file winning (DuckDB).
WITH raw AS (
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

), typed AS (
  SELECT CASE WHEN regexp_full_match(replace(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN replace(replace(regexp_replace(value, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.')::DOUBLE END AS vl_salario,
         CASE WHEN regexp_full_match(regexp_replace(string_split(data, '/')[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(data, '/')[1], '^\s+|\s+$', '', 'g') AS INTEGER) END AS nu_mes,
         CASE WHEN regexp_full_match(regexp_replace(string_split(data, '/')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(data, '/')[2], '^\s+|\s+$', '', 'g') AS INTEGER) END AS nu_ano,
         landed_at, file_path
  FROM raw
), kept AS (
  SELECT * FROM typed
  WHERE nu_mes IS NOT NULL AND nu_ano IS NOT NULL AND (nu_ano > 1994 OR (nu_ano = 1994 AND nu_mes >= 7))
)
SELECT vl_salario, nu_mes, nu_ano FROM kept
QUALIFY row_number() OVER (PARTITION BY nu_ano, nu_mes ORDER BY landed_at DESC, file_path DESC) = 1
