"""DuckDB statements of what the series analytics and landing checks compute.

They build on the statements of the landing jobs, kept as ``.sql`` files in
this folder, and are used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _file(name: str) -> str:
    text = resources.files("serieslake.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return text.split("\n", 1)[1]


def basket_panel() -> str:
    return _file("basket_panel")


def trusted_basket() -> str:
    return _file("trusted_basket")


def trusted_wage() -> str:
    return _file("trusted_wage")


def purchasing_power() -> str:
    return _file("purchasing_power")


def fill_forward() -> str:
    return f"""
SELECT cd_serie, nu_ano, nu_mes, vl_raw,
       last_value(vl_raw IGNORE NULLS) OVER (PARTITION BY cd_serie ORDER BY nu_ano, nu_mes
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS vl_filled
FROM ({basket_panel()}) p"""


def fill_backward() -> str:
    return f"""
SELECT cd_serie, nu_ano, nu_mes, vl_raw,
       first_value(vl_raw IGNORE NULLS) OVER (PARTITION BY cd_serie ORDER BY nu_ano, nu_mes
         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS vl_filled
FROM ({basket_panel()}) p"""


def yoy_basket_change() -> str:
    return f"""
SELECT b.cd_serie, b.nu_ano, b.nu_mes, b.vl_cesta, p.vl_cesta AS vl_prev,
       (b.vl_cesta / nullif(p.vl_cesta, 0) - 1) * 100 AS yoy_pct
FROM ({trusted_basket()}) b LEFT JOIN ({trusted_basket()}) p
  ON p.cd_serie = b.cd_serie AND p.nu_ano = b.nu_ano - 1 AND p.nu_mes = b.nu_mes"""


def basket_index() -> str:
    return f"""
SELECT b.cd_serie, b.nu_ano, b.nu_mes, 100 * b.vl_cesta / nullif(x.vl_cesta, 0) AS idx
FROM ({trusted_basket()}) b LEFT JOIN (SELECT cd_serie, vl_cesta FROM ({trusted_basket()}) WHERE nu_ano = 2010 AND nu_mes = 1) x
  USING (cd_serie)"""


def rolling_12m_basket() -> str:
    return f"""
SELECT b.cd_serie, b.nu_ano, b.nu_mes, count(o.vl_cesta)::INTEGER AS n_months, avg(o.vl_cesta) AS avg_12m
FROM ({trusted_basket()}) b JOIN ({trusted_basket()}) o
  ON o.cd_serie = b.cd_serie
 AND o.nu_ano * 12 + o.nu_mes BETWEEN b.nu_ano * 12 + b.nu_mes - 11 AND b.nu_ano * 12 + b.nu_mes
GROUP BY b.cd_serie, b.nu_ano, b.nu_mes"""


def national_basket_power() -> str:
    return f"""
SELECT b.nu_ano, b.nu_mes, count(b.vl_cesta) AS n_series, avg(b.vl_cesta) AS avg_cesta, w.vl_salario,
       CASE WHEN avg(b.vl_cesta) <> 0 THEN printf('%.2f', w.vl_salario / avg(b.vl_cesta))::DOUBLE END AS vl_poder
FROM ({trusted_basket()}) b JOIN ({trusted_wage()}) w USING (nu_ano, nu_mes)
GROUP BY b.nu_ano, b.nu_mes, w.vl_salario"""


def series_gap_report() -> str:
    return f"""
WITH p AS (SELECT *, nu_ano * 12 + nu_mes - 1 AS i FROM ({basket_panel()})),
s AS (SELECT cd_serie, min(i) FILTER (WHERE vl_raw IS NOT NULL) AS f, max(i) FILTER (WHERE vl_raw IS NOT NULL) AS l,
             count(*) AS n_rows FROM p GROUP BY cd_serie)
SELECT s.cd_serie, (s.f // 12)::INTEGER AS first_ano, (s.f % 12 + 1)::INTEGER AS first_mes,
       (s.l // 12)::INTEGER AS last_ano, (s.l % 12 + 1)::INTEGER AS last_mes, s.n_rows,
       (SELECT count(*) FROM p WHERE p.cd_serie = s.cd_serie AND p.i > s.f AND p.i < s.l AND p.vl_raw IS NULL) AS n_null,
       coalesce(greatest(s.l - s.f - 1, 0)
         - (SELECT count(*) FROM p WHERE p.cd_serie = s.cd_serie AND p.i > s.f AND p.i < s.l), 0)::BIGINT AS n_absent
FROM s"""


def wage_adjustments() -> str:
    return f"""
SELECT nu_ano, nu_mes, vl_prev, vl_salario, (vl_salario / nullif(vl_prev, 0) - 1) * 100 AS pct
FROM (SELECT *, lag(vl_salario) OVER (ORDER BY nu_ano, nu_mes) AS vl_prev,
             row_number() OVER (ORDER BY nu_ano, nu_mes) AS n FROM ({trusted_wage()}))
WHERE n > 1 AND vl_salario IS DISTINCT FROM vl_prev"""


_LINES = """
SELECT file_path, line_no, landed_at, line,
       CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '')
            ELSE regexp_replace(line, '\\r$', '') END AS text
FROM landing_lines"""


def _cells() -> str:
    return f"SELECT *, string_split(text, ';') AS cells FROM ({_LINES})"


_PERIOD_OK = (
    "(regexp_full_match(trim(string_split({c}, '/')[1]), '[+-]?[0-9]+')"
    " AND TRY_CAST(trim(string_split({c}, '/')[1]) AS INTEGER) BETWEEN 1 AND 12"
    " AND regexp_full_match(trim(string_split({c}, '/')[2]), '[+-]?[0-9]+')"
    " AND TRY_CAST(trim(string_split({c}, '/')[2]) AS INTEGER) IS NOT NULL)"
)


def landing_bad_lines() -> str:
    ok = _PERIOD_OK.format(c="c.cells[1]")
    number = "'-?[0-9]{1,3}([.][0-9]{3})*(,[0-9]+)?'"
    return f"""
WITH c AS ({_cells()}), w AS (SELECT file_path, len(cells) AS width FROM c WHERE line_no = 1)
SELECT file_path, line_no, line, reason FROM (
  SELECT c.file_path, c.line_no, c.line,
    CASE WHEN len(c.cells) <> coalesce(w.width, -1) THEN 'cells'
         WHEN NOT coalesce({ok}, false) THEN 'period'
         WHEN len(list_filter(c.cells[2:], lambda x: NOT (trim(x) IN ('', '-') OR regexp_full_match(trim(x), {number})))) > 0
         THEN 'number' END AS reason
  FROM c LEFT JOIN w USING (file_path)
  WHERE c.line_no <> 1 AND c.text <> '' AND trim(c.cells[1]) IS DISTINCT FROM 'Fonte'
) WHERE reason IS NOT NULL"""


def header_drift_report() -> str:
    return f"""
WITH h AS (SELECT file_path, landed_at, cells[2:] AS cols, list_sort(list_distinct(cells[2:])) AS s
           FROM ({_cells()}) WHERE line_no = 1 AND starts_with(file_path, 'landing/cesta-essencial/')),
r AS (SELECT s, arg_min(file_path, (landed_at, file_path)) AS ref, arg_min(cols, (landed_at, file_path)) AS ref_cols
      FROM h GROUP BY s)
SELECT h.file_path, r.ref AS reference_file, len(h.cols)::INTEGER AS n_columns
FROM h JOIN r USING (s) WHERE h.cols <> r.ref_cols"""


def series_header_parse() -> str:
    return f"""
WITH h AS (SELECT DISTINCT unnest(cells[2:]) AS series_header FROM ({_cells()}) WHERE line_no = 1),
p AS (SELECT series_header, string_split(series_header, ' - ') AS s FROM h)
SELECT series_header,
  CASE WHEN len(s) >= 3 AND regexp_full_match(s[1], '[0-9]+') THEN s[1]::BIGINT END AS code,
  CASE WHEN len(s) >= 3 AND regexp_full_match(s[1], '[0-9]+') THEN s[2] END AS measure,
  CASE WHEN len(s) >= 4 AND regexp_full_match(s[1], '[0-9]+') THEN s[len(s) - 1] END AS city,
  CASE WHEN len(s) >= 3 AND regexp_full_match(s[1], '[0-9]+') THEN s[len(s)] END AS unit,
  CASE WHEN len(s) >= 3 AND regexp_full_match(s[1], '[0-9]+') THEN
    trim(regexp_replace(lower(strip_accents(array_to_string(s[2:len(s) - 1], ' - '))), '[^a-z0-9]+', '_', 'g'), '_') END
    AS column_name
FROM p"""


def city_label_match() -> str:
    return f"""
WITH raw AS ({_file('raw_basket_landing')}),
l AS (SELECT string_split(series_header, ' - ')[1]::BIGINT AS cd_serie,
             arg_max(TRY_CAST(regexp_extract(file_path, 'uf=([0-9]+)', 1) AS INTEGER), (landed_at, file_path)) AS state_id,
             arg_max(string_split(series_header, ' - ')[len(string_split(series_header, ' - ')) - 1], (landed_at, file_path)) AS nm_cidade
      FROM raw WHERE len(string_split(series_header, ' - ')) >= 4
        AND regexp_full_match(string_split(series_header, ' - ')[1], '[0-9]+')
      GROUP BY 1),
n AS (SELECT city_id, state_id, regexp_replace(trim(lower(nfc_normalize(city_name))), '\\s+', ' ', 'g') AS k FROM cities)
SELECT l.cd_serie, l.state_id, l.nm_cidade, count(n.city_id)::INTEGER AS n_matches,
       CASE WHEN count(n.city_id) = 1 THEN min(n.city_id) END AS city_id
FROM l LEFT JOIN n ON n.state_id = l.state_id
  AND n.k = regexp_replace(trim(lower(nfc_normalize(l.nm_cidade))), '\\s+', ' ', 'g')
GROUP BY ALL"""


def state_power_published() -> str:
    return f"""
SELECT ci.state_id, s.state_code, p.nu_ano, p.nu_mes, count(*) AS n_series,
       count(p.vl_poder_compra) AS n_valued, avg(p.vl_poder_compra) AS avg_poder
FROM ({purchasing_power()}) p JOIN ({city_label_match()}) m ON m.cd_serie = p.cd_serie AND m.n_matches = 1
JOIN cities ci ON ci.city_id = m.city_id JOIN states s ON s.state_id = ci.state_id
GROUP BY ALL"""


def published_vs_collected_basket(city_basket_fill_sql: str) -> str:
    return f"""
SELECT b.cd_serie, m.city_id, b.nu_ano, b.nu_mes, b.vl_cesta AS published, f.basket_filled AS collected,
       (f.basket_filled / nullif(b.vl_cesta, 0) - 1) * 100 AS diff_pct
FROM ({trusted_basket()}) b JOIN ({city_label_match()}) m ON m.cd_serie = b.cd_serie AND m.n_matches = 1
JOIN ({city_basket_fill_sql}) f ON f.city_id = m.city_id AND f.nu_ano = b.nu_ano AND f.nu_mes = b.nu_mes
WHERE b.vl_cesta IS NOT NULL AND f.basket_filled IS NOT NULL"""


def landing_file_check() -> str:
    ok = _PERIOD_OK.format(c="c.cells[1]")
    return f"""
WITH c AS ({_cells()}),
h AS (SELECT file_path, len(cells)::INTEGER AS n_columns, starts_with(line, chr(65279)) AS has_bom,
             trim(cells[1]) = 'Data' AS header_ok FROM c WHERE line_no = 1),
f AS (
  SELECT c.file_path, count(*)::INTEGER AS n_lines,
         count(*) FILTER (WHERE c.line_no <> 1 AND coalesce({ok}, false))::INTEGER AS n_data_lines,
         count(*) FILTER (WHERE c.line_no <> 1 AND c.text <> '' AND len(c.cells) <> h.n_columns)::INTEGER AS bad_lines,
         count(*) FILTER (WHERE c.text = '')::INTEGER AS blank_lines,
         coalesce(arg_max(trim(c.cells[1]), c.line_no) FILTER (WHERE c.text <> '') = 'Fonte', false) AS has_footer,
         bool_or(ends_with(c.line, chr(13))) AS has_crlf,
         string_agg(c.line, chr(10) ORDER BY c.line_no) AS body
  FROM c LEFT JOIN h USING (file_path) GROUP BY c.file_path
)
SELECT f.file_path, f.n_lines, h.n_columns, f.n_data_lines, f.bad_lines, f.blank_lines, f.has_footer,
       h.has_bom, f.has_crlf, h.header_ok,
       (SELECT min(g.file_path) FROM f g WHERE g.body = f.body AND g.file_path <> f.file_path) AS duplicate_of
FROM f LEFT JOIN h USING (file_path)"""


def lake_sql_rollup() -> str:
    return f"""
SELECT nu_ano, cd_serie, count(*) AS n_rows, avg(vl_poder_compra) AS avg_poder, max(vl_poder_compra) AS max_poder
FROM ({purchasing_power()}) p GROUP BY GROUPING SETS ((nu_ano, cd_serie), (nu_ano))"""


def period_sort() -> str:
    return f"""
SELECT row_number() OVER (ORDER BY nu_ano, nu_mes, cd_serie) AS pos, nu_ano, nu_mes, cd_serie, vl_poder_compra
FROM ({purchasing_power()}) p"""


def landing_export() -> str:
    return f"""
WITH b AS ({trusted_basket()}),
s AS (SELECT cd_serie, arg_max(nm_cidade, nu_ano * 12 + nu_mes) AS city, count(*) AS n FROM b GROUP BY cd_serie)
SELECT 'export/cesta-essencial/' || cd_serie || '.csv' AS file_path, line_no::INTEGER AS line_no, line FROM (
  SELECT cd_serie, 1 AS line_no, 'Data;' || cd_serie || ' - Cesta essencial - ' || city || ' - u.m.v.' AS line FROM s
  UNION ALL
  SELECT cd_serie, 1 + row_number() OVER (PARTITION BY cd_serie ORDER BY nu_ano, nu_mes),
         printf('%02d/%04d', nu_mes, nu_ano) || ';' ||
         coalesce(translate(format('{{:,.2f}}', vl_cesta), ',.', '.,'), '-')
  FROM b
  UNION ALL
  SELECT cd_serie, n + 2, 'Fonte;Obs. Preços' FROM s
)"""


def power_loss_spells() -> str:
    return f"""
WITH p AS (SELECT cd_serie AS c, nu_ano AS y, nu_mes AS m, vl_poder_compra AS v, nu_ano * 100 + nu_mes AS t
           FROM ({purchasing_power()}) WHERE vl_poder_compra IS NOT NULL),
q AS (SELECT *, coalesce(v < max(v) OVER (PARTITION BY c ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS low FROM p),
e AS (SELECT a.c, a.t AS top, a.v AS best, (SELECT min(t) FROM q b WHERE b.c = a.c AND b.t > a.t AND NOT b.low) AS back
      FROM q a WHERE NOT a.low)
SELECT e.c AS cd_serie, (min(q.t) // 100)::INTEGER AS start_ano, (min(q.t) % 100)::INTEGER AS start_mes,
       (top // 100)::INTEGER AS peak_ano, (top % 100)::INTEGER AS peak_mes, best AS peak_poder,
       arg_min(q.y, (q.v, q.t)) AS low_ano, arg_min(q.m, (q.v, q.t)) AS low_mes, min(q.v) AS low_poder,
       count(*)::INTEGER AS n_months, (back // 100)::INTEGER AS back_ano, (back % 100)::INTEGER AS back_mes
FROM e JOIN q ON q.c = e.c AND q.t > e.top AND (back IS NULL OR q.t < back)
GROUP BY e.c, top, best, back"""


def basket_seasonal_adjust() -> str:
    return f"""
WITH k AS (SELECT cd_serie, min(nu_ano * 12 + nu_mes) AS f FROM ({basket_panel()})
           WHERE vl_raw IS NOT NULL AND nu_mes BETWEEN 1 AND 12 GROUP BY cd_serie),
b AS (SELECT b.*, nu_ano * 12 + nu_mes AS t FROM ({trusted_basket()}) b JOIN k USING (cd_serie)
      WHERE nu_mes BETWEEN 1 AND 12 AND nu_ano * 12 + nu_mes >= f),
r AS (SELECT b.cd_serie, b.t, b.nu_mes, any_value(b.vl_cesta) / nullif(
        sum(CASE WHEN abs(o.t - b.t) = 6 THEN o.vl_cesta / 2 ELSE o.vl_cesta END) / 12, 0) AS ratio
      FROM b JOIN b o ON o.cd_serie = b.cd_serie AND o.t BETWEEN b.t - 6 AND b.t + 6
      GROUP BY b.cd_serie, b.t, b.nu_mes HAVING count(o.vl_cesta) = 13),
f AS (SELECT cd_serie, nu_mes, avg(ratio) AS raw FROM r GROUP BY ALL),
s AS (SELECT cd_serie, avg(raw) AS mean FROM f GROUP BY ALL HAVING count(raw) = 12)
SELECT b.cd_serie, b.nu_ano, b.nu_mes, b.vl_cesta, raw / mean AS seasonal_factor,
       b.vl_cesta / nullif(raw / mean, 0) AS vl_adjusted
FROM b LEFT JOIN s USING (cd_serie) LEFT JOIN f ON f.cd_serie = s.cd_serie AND f.nu_mes = b.nu_mes"""
