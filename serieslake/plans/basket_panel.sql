-- Unfilled basket panel, latest file winning (DuckDB).
WITH raw AS (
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

), typed AS (
  SELECT CASE WHEN len(string_split(series_header, ' - ')) >= 4
               AND regexp_full_match(string_split(series_header, ' - ')[1], '[0-9]+')
              THEN TRY_CAST(string_split(series_header, ' - ')[1] AS BIGINT) END AS cd_serie,
         string_split(series_header, ' - ')[len(string_split(series_header, ' - ')) - 1] AS nm_cidade,
         CASE WHEN regexp_full_match(regexp_replace(string_split(data, '/')[1], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(data, '/')[1], '^\s+|\s+$', '', 'g') AS INTEGER) END AS nu_mes,
         CASE WHEN regexp_full_match(regexp_replace(string_split(data, '/')[2], '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(string_split(data, '/')[2], '^\s+|\s+$', '', 'g') AS INTEGER) END AS nu_ano,
         CASE WHEN regexp_full_match(replace(replace(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN replace(replace(regexp_replace(cell, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.')::DOUBLE END AS vl_raw,
         landed_at, file_path
  FROM raw
), panel AS (
  SELECT cd_serie, nm_cidade, nu_ano, nu_mes, vl_raw FROM typed
  WHERE cd_serie IS NOT NULL AND nu_mes IS NOT NULL AND nu_ano IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cd_serie, nu_ano, nu_mes ORDER BY landed_at DESC, file_path DESC) = 1
)
SELECT * FROM panel
