"""DuckDB statements of what the quote jobs compute, used to check them.

Each constant is one query over the input tables registered as views under
their own names; later ones build on earlier ones as common table
expressions.
"""

# Outer white space removed, '.' deleted, ',' made '.', then a plain decimal.
_NUM = (
    "CASE WHEN regexp_full_match(replace(replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '.', ''), ',', '.'),"
    " '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
    " THEN replace(replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '.', ''), ',', '.')::DOUBLE END"
)
# Token i (1-based) of a '/'-split period as an integer, else NULL.
_TOK = (
    "CASE WHEN regexp_full_match(regexp_replace(string_split({x}, '/')[{i}], '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')"
    " THEN TRY_CAST(regexp_replace(string_split({x}, '/')[{i}], '^\\s+|\\s+$', '', 'g') AS INTEGER) END"
)

QUOTE_PRICE_PARSE_SQL = f"SELECT quote_id, price, {_NUM.format(x='price')} AS price_value FROM price_quotes"

QUOTE_PERIOD_PARSE_SQL = (
    f"SELECT quote_id, period, {_TOK.format(x='period', i=1)} AS nu_mes,"
    f" {_TOK.format(x='period', i=2)} AS nu_ano FROM price_quotes"
)

QUOTE_CLEAN_SQL = f"""
SELECT quote_id, city_id, outlet_id, item_code, nu_ano, nu_mes, price_value, collected_at, entered_at
FROM (
  SELECT q.*, {_TOK.format(x='period', i=1)} AS nu_mes, {_TOK.format(x='period', i=2)} AS nu_ano,
         {_NUM.format(x='price')} AS price_value
  FROM price_quotes q
) t
WHERE nu_mes BETWEEN 1 AND 12 AND nu_ano IS NOT NULL AND price_value > 0
  AND item_code IN (SELECT item_code FROM basket_items)
"""

QUOTE_DEDUP_LATEST_SQL = f"""
SELECT * FROM ({QUOTE_CLEAN_SQL}) c
QUALIFY row_number() OVER (PARTITION BY city_id, outlet_id, item_code, nu_ano, nu_mes
                           ORDER BY entered_at DESC, quote_id DESC) = 1
"""

CITY_ITEM_MONTH_PRICE_SQL = f"""
SELECT city_id, item_code, nu_ano, nu_mes, count(*) AS n_quotes, avg(price_value) AS avg_price,
       min(price_value) AS min_price, max(price_value) AS max_price
FROM ({QUOTE_DEDUP_LATEST_SQL}) d
GROUP BY ALL
"""

CITY_ITEM_MONTH_MEDIAN_SQL = f"""
SELECT city_id, item_code, nu_ano, nu_mes, count(*) AS n_quotes, median(price_value) AS median_price
FROM ({QUOTE_DEDUP_LATEST_SQL}) d
GROUP BY ALL
"""

CITY_BASKET_COST_SQL = f"""
SELECT city_id, nu_ano, nu_mes, count(DISTINCT item_code)::INTEGER AS items_priced,
       CASE WHEN count(DISTINCT item_code) = (SELECT count(*) FROM basket_items)
            THEN sum(b.monthly_quantity * p.avg_price) END AS basket_cost
FROM ({CITY_ITEM_MONTH_PRICE_SQL}) p JOIN basket_items b USING (item_code)
GROUP BY city_id, nu_ano, nu_mes
"""

CITY_BASKET_FILL_SQL = f"""
SELECT city_id, nu_ano, nu_mes, basket_cost, basket_filled,
       basket_cost IS NULL AND basket_filled IS NOT NULL AS filled
FROM (
  SELECT *, coalesce(basket_cost, (p + n) / 2, p, n) AS basket_filled
  FROM (
    SELECT *,
      last_value(basket_cost IGNORE NULLS) OVER (PARTITION BY city_id ORDER BY nu_ano, nu_mes
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p,
      first_value(basket_cost IGNORE NULLS) OVER (PARTITION BY city_id ORDER BY nu_ano, nu_mes
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n
    FROM ({CITY_BASKET_COST_SQL}) c
  ) x
) y
"""

CITY_MONTH_ITEM_WIDE_SQL = (
    "SELECT city_id, nu_ano, nu_mes, "
    + ", ".join(f"max(avg_price) FILTER (WHERE item_code = {i}) AS item_{i:02d}" for i in range(1, 14))
    + f" FROM ({CITY_ITEM_MONTH_PRICE_SQL}) p GROUP BY city_id, nu_ano, nu_mes"
)


def city_power_sql(trusted_wage_sql: str) -> str:
    """Purchasing power per city from collected prices, given the wage query."""
    return f"""
SELECT f.city_id, f.nu_ano, f.nu_mes, w.vl_salario, f.basket_filled,
       last_day(make_date(f.nu_ano, f.nu_mes, 1)) AS dt_data,
       CASE WHEN f.basket_filled <> 0 THEN printf('%.2f', w.vl_salario / f.basket_filled)::DOUBLE END AS vl_poder
FROM ({CITY_BASKET_FILL_SQL}) f JOIN ({trusted_wage_sql}) w USING (nu_ano, nu_mes)
"""

LATE_QUOTE_REPORT_SQL = """
SELECT city_id, year(collected_at)::INTEGER AS nu_ano, month(collected_at)::INTEGER AS nu_mes,
       count(*) AS n_quotes,
       count(*) FILTER (WHERE epoch_us(entered_at) - epoch_us(collected_at) >= 2592000000000) AS n_late,
       floor(max(epoch_us(entered_at) - epoch_us(collected_at)) / 86400000000)::BIGINT AS max_lag_days
FROM (SELECT DISTINCT ON (quote_id) * FROM price_quotes) q
GROUP BY ALL
"""

CORRECTION_REPORT_SQL = f"""
SELECT city_id, outlet_id, item_code, nu_ano, nu_mes, count(*) AS n_entries,
       arg_min(price_value, (entered_at, quote_id)) AS first_price,
       arg_max(price_value, (entered_at, quote_id)) AS last_price,
       arg_min(price_value, (entered_at, quote_id)) IS DISTINCT FROM arg_max(price_value, (entered_at, quote_id)) AS changed
FROM (SELECT DISTINCT ON (quote_id) * FROM ({QUOTE_CLEAN_SQL})) c
GROUP BY ALL
HAVING count(*) >= 2
"""

DUPLICATE_SUBMISSION_REPORT_SQL = """
SELECT city_id, count(*) AS n_rows, count(DISTINCT quote_id) AS n_ids,
       count(*) - count(DISTINCT quote_id) AS n_repeats
FROM price_quotes GROUP BY city_id
"""

OUTLET_COVERAGE_SQL = f"""
SELECT city_id, nu_ano, nu_mes, count(DISTINCT outlet_id) AS n_outlets,
       count(DISTINCT item_code) AS n_items, count(DISTINCT quote_id) AS n_quotes
FROM ({QUOTE_CLEAN_SQL}) c GROUP BY ALL
"""

ITEM_PRICE_DISPERSION_SQL = f"""
SELECT item_code, nu_ano, nu_mes, count(*) AS n_quotes, avg(price_value) AS avg_price,
       stddev_samp(price_value) AS stddev_price,
       stddev_samp(price_value) / nullif(avg(price_value), 0) AS cv
FROM ({QUOTE_DEDUP_LATEST_SQL}) d GROUP BY ALL
"""

STATE_YEAR_QUOTE_COUNTS_SQL = f"""
SELECT ci.state_id, s.state_code, c.nu_ano, count(DISTINCT c.quote_id) AS n_quotes,
       count(DISTINCT c.city_id) AS n_cities, count(DISTINCT c.outlet_id) AS n_outlets
FROM ({QUOTE_CLEAN_SQL}) c JOIN cities ci USING (city_id) JOIN states s ON s.state_id = ci.state_id
GROUP BY ALL
"""

QUOTE_OUTLIER_FLAGS_SQL = f"""
SELECT d.quote_id, d.city_id, d.item_code, d.nu_ano, d.nu_mes, d.price_value, m.median_price,
       d.price_value / m.median_price AS ratio
FROM ({QUOTE_DEDUP_LATEST_SQL}) d JOIN ({CITY_ITEM_MONTH_MEDIAN_SQL}) m
  USING (city_id, item_code, nu_ano, nu_mes)
WHERE d.price_value > m.median_price * 3 OR d.price_value < m.median_price / 3
"""

STATE_MONTH_BASKET_SQL = f"""
SELECT ci.state_id, s.state_code, c.nu_ano, c.nu_mes, count(*) AS n_cities, avg(c.basket_cost) AS avg_basket,
       min(c.basket_cost) AS min_basket, max(c.basket_cost) AS max_basket
FROM ({CITY_BASKET_COST_SQL}) c JOIN cities ci USING (city_id) JOIN states s ON s.state_id = ci.state_id
WHERE c.basket_cost IS NOT NULL
GROUP BY ALL
"""

ITEM_SEASONALITY_SQL = f"""
SELECT item_code, nu_mes, count(*) AS n_ratios, avg(ratio) AS seasonal_factor
FROM (
  SELECT item_code, nu_mes, avg_price / avg(avg_price) OVER (PARTITION BY city_id, item_code, nu_ano) AS ratio
  FROM ({CITY_ITEM_MONTH_PRICE_SQL}) p
) r GROUP BY ALL
"""

BASKET_ITEM_SHARES_SQL = f"""
SELECT p.city_id, p.nu_ano, p.nu_mes, p.item_code, b.monthly_quantity * p.avg_price AS item_cost,
       b.monthly_quantity * p.avg_price / c.basket_cost AS share
FROM ({CITY_ITEM_MONTH_PRICE_SQL}) p JOIN basket_items b USING (item_code)
JOIN ({CITY_BASKET_COST_SQL}) c USING (city_id, nu_ano, nu_mes)
WHERE c.basket_cost IS NOT NULL
"""


def top_cities_power_month_sql(trusted_wage_sql: str) -> str:
    return f"""
SELECT nu_ano, nu_mes, pos::INTEGER AS pos, city_id, vl_poder FROM (
  SELECT *, row_number() OVER (PARTITION BY nu_ano, nu_mes ORDER BY vl_poder DESC, city_id) AS pos
  FROM ({city_power_sql(trusted_wage_sql)}) p WHERE vl_poder IS NOT NULL
) r WHERE pos <= 10
"""


def power_rank_within_state_sql(trusted_wage_sql: str) -> str:
    return f"""
SELECT ci.state_id, p.nu_ano, p.nu_mes, p.city_id, p.vl_poder,
       (rank() OVER (PARTITION BY ci.state_id, p.nu_ano, p.nu_mes ORDER BY p.vl_poder DESC))::INTEGER AS rank_in_state,
       (count(*) OVER (PARTITION BY ci.state_id, p.nu_ano, p.nu_mes))::INTEGER AS n_in_state
FROM ({city_power_sql(trusted_wage_sql)}) p JOIN cities ci USING (city_id)
WHERE p.vl_poder IS NOT NULL
"""

LATE_QUOTE_ALERTS_SQL = f"""
SELECT DISTINCT quote_id, city_id, item_code, nu_ano, nu_mes,
       floor((epoch_us(entered_at) - epoch_us(collected_at)) / 86400000000)::BIGINT AS lag_days
FROM ({QUOTE_CLEAN_SQL}) c
WHERE epoch_us(entered_at) - epoch_us(collected_at) >= 2592000000000
"""

OUTLET_CHURN_REPORT_SQL = f"""
WITH s AS (SELECT DISTINCT city_id, outlet_id, nu_ano * 12 + nu_mes - 1 AS t FROM ({QUOTE_CLEAN_SQL}) c),
b AS (SELECT coalesce(n.city_id, p.city_id) AS city_id, coalesce(n.t, p.t + 1) AS t,
             n.outlet_id IS NOT NULL AS is_now, p.outlet_id IS NOT NULL AS was
      FROM s n FULL JOIN s p ON n.city_id = p.city_id AND n.outlet_id = p.outlet_id AND n.t = p.t + 1)
SELECT city_id, (t // 12)::INTEGER AS nu_ano, (t % 12 + 1)::INTEGER AS nu_mes,
       count(*) FILTER (WHERE is_now) AS n_outlets,
       count(*) FILTER (WHERE is_now AND NOT was) AS n_joined,
       count(*) FILTER (WHERE was AND NOT is_now) AS n_left
FROM b WHERE t <= (SELECT max(t) FROM s) GROUP BY ALL
"""


def basket_work_hours_sql(trusted_wage_sql: str) -> str:
    """Hours of work at the wage floor (220 a month) for the collected basket."""
    return f"""
SELECT f.city_id, f.nu_ano, f.nu_mes, f.basket_filled, w.vl_salario,
       CASE WHEN w.vl_salario <> 0 THEN printf('%.2f', f.basket_filled * 220 / w.vl_salario)::DOUBLE END AS work_hours
FROM ({CITY_BASKET_FILL_SQL}) f JOIN ({trusted_wage_sql}) w USING (nu_ano, nu_mes)
"""

BASKET_SHARE_SHIFT_SQL = f"""
WITH y AS (SELECT city_id, item_code, nu_ano, avg(share) AS share FROM ({BASKET_ITEM_SHARES_SQL}) s GROUP BY ALL),
m AS (SELECT a.city_id, a.item_code, a.nu_ano, b.share AS share_prev, a.share, a.share - b.share AS change
      FROM y a JOIN y b ON b.city_id = a.city_id AND b.item_code = a.item_code AND b.nu_ano = a.nu_ano - 1)
SELECT city_id, nu_ano, pos::INTEGER AS pos, item_code, share_prev, share, change FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, nu_ano ORDER BY abs(change) DESC, item_code) AS pos FROM m
) r WHERE pos <= 3
"""

QUOTE_PRICE_HISTORY_SQL = f"""
SELECT city_id, outlet_id, item_code, nu_ano, nu_mes, quote_id, price_value, entered_at AS valid_from,
       lead(entered_at) OVER w AS valid_to, lead(entered_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT ON (city_id, outlet_id, item_code, nu_ano, nu_mes, entered_at) *
      FROM ({QUOTE_CLEAN_SQL}) ORDER BY quote_id DESC)
WINDOW w AS (PARTITION BY city_id, outlet_id, item_code, nu_ano, nu_mes ORDER BY entered_at)
"""

CHEAPEST_BASKET_SHOP_SQL = f"""
WITH p AS (SELECT * FROM ({QUOTE_DEDUP_LATEST_SQL}) JOIN basket_items USING (item_code)),
shops AS (SELECT city_id, nu_ano, nu_mes, outlet_id, sum(monthly_quantity * price_value ORDER BY item_code) AS cost
          FROM p GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM basket_items)),
lowest AS (SELECT city_id, nu_ano, nu_mes, item_code, min(monthly_quantity * price_value) AS cost FROM p GROUP BY ALL),
mixed AS (SELECT city_id, nu_ano, nu_mes, sum(cost ORDER BY item_code) AS mixed_cost
          FROM lowest GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM basket_items))
SELECT m.city_id, m.nu_ano, m.nu_mes, arg_min(s.outlet_id, (s.cost, s.outlet_id)) AS outlet_id,
       min(s.cost) AS one_shop_cost, count(s.cost) AS n_full_shops, any_value(m.mixed_cost) AS mixed_cost
FROM mixed m LEFT JOIN shops s USING (city_id, nu_ano, nu_mes) GROUP BY ALL
"""

_BARE = "regexp_replace(regexp_replace(price, '^\\s+|\\s+$', '', 'g'), '^R\\$\\s*', '')"

QUOTE_REPAIR_SQL = f"""
WITH t AS (
  SELECT *, {_TOK.format(x='period', i=1)} AS m, {_TOK.format(x='period', i=2)} AS y, {_NUM.format(x='price')} AS p,
         CASE WHEN regexp_full_match({_BARE}, '[0-9]+[.][0-9][0-9]') THEN {_BARE}::DOUBLE
              ELSE {_NUM.format(x=_BARE)} END AS price_value
  FROM (SELECT DISTINCT ON (quote_id) * FROM price_quotes)
), r AS (
  SELECT *, CASE WHEN m BETWEEN 1 AND 12 AND y IS NOT NULL THEN y ELSE year(collected_at) END::INTEGER AS nu_ano,
         CASE WHEN m BETWEEN 1 AND 12 AND y IS NOT NULL THEN m ELSE month(collected_at) END::INTEGER AS nu_mes FROM t
)
SELECT quote_id, city_id, outlet_id, item_code, nu_ano, nu_mes, price_value, collected_at, entered_at,
       nu_ano IS DISTINCT FROM y OR nu_mes IS DISTINCT FROM m AS period_fixed,
       price_value IS DISTINCT FROM p AS price_fixed
FROM r
WHERE price_value > 0 AND item_code IN (SELECT item_code FROM basket_items)
  AND (nu_ano IS DISTINCT FROM y OR nu_mes IS DISTINCT FROM m OR price_value IS DISTINCT FROM p)
"""

PRICE_SHEET_UNPIVOT_SQL = f"""
WITH p AS (SELECT * FROM ({CITY_ITEM_MONTH_PRICE_SQL}) WHERE item_code BETWEEN 1 AND 13)
SELECT m.city_id, m.nu_ano, m.nu_mes, i::INTEGER AS item_code, p.avg_price AS vl_preco
FROM (SELECT DISTINCT city_id, nu_ano, nu_mes FROM ({CITY_ITEM_MONTH_PRICE_SQL})) m CROSS JOIN range(1, 14) r(i)
LEFT JOIN p ON p.city_id = m.city_id AND p.nu_ano = m.nu_ano AND p.nu_mes = m.nu_mes AND p.item_code = i
"""
