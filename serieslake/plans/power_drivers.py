"""Why purchasing power changed: the share of the wage and of every basket item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.operators.joins import lookup_join
from serieslake.plans.city_reports import basket_item_shares
from serieslake.plans.quotes import QuoteInputs
from serieslake.plans.quotes_sql import CITY_BASKET_COST_SQL, CITY_ITEM_MONTH_PRICE_SQL

REGION_MONTH = ["macro_region", "nu_ano", "nu_mes"]


def _year_before(value: str, *keys: str) -> Column:
    """The value of the same month a year earlier, from the same rows."""
    return F.first(value).over(Window.partitionBy(*keys, "nu_mes").orderBy("nu_ano").rangeBetween(-1, -1))


def region_power_drivers(item_costs: DataFrame, wage: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Each region's change in purchasing power over a year, split into parts that add up to it.

    ``item_costs`` holds the cost of every basket item in the months in which a city
    priced them all; a city counts if the same month a year earlier is among them.
    Costs are means over cities by population. The change is in log percent; an
    item's part is its cost change over the logarithmic mean of both basket costs.
    The row without an item is the wage's part.
    """
    both = item_costs.select("city_id", "nu_ano", "nu_mes", "item_code", "item_cost").withColumn(
        "before", _year_before("item_cost", "city_id", "item_code")
    ).where(F.col("before").isNotNull())
    people = lookup_join(cities.where("population > 0").select("city_id", "state_id", "population"), states.select("state_id", "macro_region"), ["state_id"])
    located = lookup_join(both, people, ["city_id"])
    weight = F.sum("population")
    items = located.groupBy(*REGION_MONTH, "item_code").agg(
        F.count("*").alias("n_cities"),
        (F.sum(F.col("population") * F.col("item_cost")) / weight).alias("now"),
        (F.sum(F.col("population") * F.col("before")) / weight).alias("before"),
    )
    # One row per region and month; its list has one entry per basket item.
    months = items.groupBy(*REGION_MONTH).agg(
        F.max("n_cities").alias("n_cities"), F.sum("now").alias("basket"), F.sum("before").alias("basket_before"),
        F.collect_list(F.struct("item_code", (F.col("now") - F.col("before")).alias("rise"))).alias("items"),
    )
    wages = wage.where("vl_salario > 0").select("nu_ano", "nu_mes", "vl_salario").withColumn("wage_before", _year_before("vl_salario"))
    months = lookup_join(months, F.broadcast(wages.where(F.col("wage_before").isNotNull())), ["nu_ano", "nu_mes"])
    growth = (F.col("basket") - F.col("basket_before")) / F.col("basket_before")
    # log1p keeps this exact where rises and falls of single items nearly cancel out.
    per_unit = F.when(growth == 0, 1 / F.col("basket_before")).otherwise(F.log1p(growth) / (F.col("basket") - F.col("basket_before")))
    months = months.withColumns({"per_unit": per_unit, "from_wage": 100 * F.log(F.col("vl_salario") / F.col("wage_before"))})
    no_item = F.lit(None).cast(items.schema["item_code"].dataType)
    parts = F.concat(
        F.array(F.struct(no_item.alias("item_code"), F.col("from_wage").alias("part"))),
        F.transform("items", lambda item: F.struct(item["item_code"].alias("item_code"), (-100 * item["rise"] * F.col("per_unit")).alias("part"))),
    )
    change = F.col("from_wage") - 100 * F.log1p(growth)
    return months.select(*REGION_MONTH, "n_cities", change.alias("power_change"), F.inline(parts)).select(
        *REGION_MONTH, "item_code", "n_cities", "power_change", "part"
    )


def region_power_drivers_sql(trusted_wage_sql: str) -> str:
    """The same in DuckDB, given the wage query."""
    return f"""
WITH b AS (SELECT * FROM ({CITY_BASKET_COST_SQL}) WHERE basket_cost IS NOT NULL),
p AS (SELECT city_id, nu_ano, nu_mes, item_code, monthly_quantity * avg_price AS cost
      FROM ({CITY_ITEM_MONTH_PRICE_SQL}) JOIN basket_items USING (item_code)),
i AS (SELECT s.macro_region, b.nu_ano, b.nu_mes, n.item_code, count(*) AS n_cities,
             sum(c.population * n.cost) / sum(c.population) AS c1, sum(c.population * o.cost) / sum(c.population) AS c0
      FROM b JOIN b y ON y.city_id = b.city_id AND y.nu_ano = b.nu_ano - 1 AND y.nu_mes = b.nu_mes
      JOIN cities c ON c.city_id = b.city_id AND c.population > 0 JOIN states s ON s.state_id = c.state_id
      JOIN p n ON n.city_id = b.city_id AND n.nu_ano = b.nu_ano AND n.nu_mes = b.nu_mes
      JOIN p o ON o.city_id = b.city_id AND o.nu_ano = b.nu_ano - 1 AND o.nu_mes = b.nu_mes AND o.item_code = n.item_code
      GROUP BY ALL),
w AS (SELECT a.nu_ano, a.nu_mes, a.vl_salario AS w1, z.vl_salario AS w0
      FROM ({trusted_wage_sql}) a JOIN ({trusted_wage_sql}) z ON z.nu_ano = a.nu_ano - 1 AND z.nu_mes = a.nu_mes
      WHERE a.vl_salario > 0 AND z.vl_salario > 0),
t AS (SELECT macro_region, nu_ano, nu_mes, max(n_cities) AS n_cities, sum(c1) AS t1, sum(c0) AS t0, any_value(w1) AS w1, any_value(w0) AS w0
      FROM i JOIN w USING (nu_ano, nu_mes) GROUP BY ALL)
SELECT macro_region, nu_ano, nu_mes, i.item_code, t.n_cities, 100 * ln((w1 / t1) / (w0 / t0)) AS power_change,
       -100 * (c1 - c0) * CASE WHEN t1 = t0 THEN 1 / t0 ELSE ln(t1 / t0) / (t1 - t0) END AS part
FROM i JOIN t USING (macro_region, nu_ano, nu_mes)
UNION ALL
SELECT macro_region, nu_ano, nu_mes, NULL, n_cities, 100 * ln((w1 / t1) / (w0 / t0)), 100 * ln(w1 / w0) FROM t"""


def run_region_power_drivers(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return region_power_drivers(basket_item_shares(q.cell_prices(), q.items), q.wage(), q.table("cities"), q.table("states"))
