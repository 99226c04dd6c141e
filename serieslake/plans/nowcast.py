"""Basket costs to expect for months that are not published yet.

Shops report prices long before the basket costs of a month are published. A
national price index is fitted to all collected prices: the log price of an
item in a city is their level plus the month's. Each published series is then
carried forward with the index from the level it had in its last months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions.periods import month_index
from serieslake.operators.twoway import fit_two_way
from serieslake.plans import landing_jobs as L
from serieslake.plans.price_index import plausible_prices
from serieslake.plans.quotes import QuoteInputs

# Published months that set the level of a series; one month alone is too noisy.
LEVEL_MONTHS = 6


def national_index(latest: DataFrame) -> DataFrame:
    """``t, level``: the month level of log prices, for each month with a collected price.

    A month in which every price is implausible has the level of the month before.
    """
    prices = latest.withColumn("t", month_index("nu_ano", "nu_mes"))
    cells = plausible_prices(prices).groupBy("t", "city_id", "item_code").agg(F.avg(F.log("price_value")).alias("y"))
    levels = fit_two_way(cells, "t", ["city_id", "item_code"], "y").units.select("t", F.col("a").alias("level"))
    return prices.select("t").distinct().join(levels, "t", "left")


def basket_nowcast(published: DataFrame, latest: DataFrame, level_months: int = LEVEL_MONTHS) -> DataFrame:
    """Expected cost of each series for every month after its last published one.

    ``published`` is the unfilled basket panel (``cd_serie, nu_ano, nu_mes,
    vl_raw``), ``latest`` the resolved quotes. Months count if any city has a
    collected price for them. A series is estimated from its own last
    ``level_months`` published values, whether or not its city is known. A
    series without a published value above 0 gives no row.
    """
    known = published.where(F.col("vl_raw").isNotNull()).select("cd_serie", month_index("nu_ano", "nu_mes").alias("t"), "vl_raw")
    index = national_index(latest).select("t", "level", F.lit(True).alias("collected")).checkpoint()
    # One row per calendar month: months without a level take the one before, the first months the one after.
    spans = known.select("t").unionByName(index.select("t")).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    months = spans.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("t")).join(index, "t", "left")
    so_far, from_here = Window.orderBy("t"), Window.orderBy("t").rowsBetween(0, Window.unboundedFollowing)
    level = F.coalesce(F.last("level", ignorenulls=True).over(so_far), F.first("level", ignorenulls=True).over(from_here))
    months = F.broadcast(months.select("t", "collected", level.alias("level")))

    newest = Window.partitionBy("cd_serie").orderBy(F.desc("t"))
    recent = known.where("vl_raw > 0").withColumn("age", F.row_number().over(newest)).where(F.col("age") <= level_months)
    bases = recent.join(months, "t").groupBy("cd_serie").agg(F.avg(F.log("vl_raw") - F.col("level")).alias("base"))
    last = known.groupBy("cd_serie").agg(F.max("t").alias("last"))
    ahead = bases.join(last, "cd_serie").join(months.where("collected"), F.col("t") > F.col("last"))
    return ahead.select(
        "cd_serie", F.floor(F.col("t") / 12).cast("int").alias("nu_ano"), (F.col("t") % 12 + 1).cast("int").alias("nu_mes"),
        F.exp(F.col("base") + F.col("level")).alias("vl_estimate"),
    )


def run_basket_nowcast(spark: SparkSession, root: str) -> DataFrame:
    quotes = QuoteInputs(spark, root)
    return basket_nowcast(L.basket_panel(L.raw_basket(quotes.table("landing_lines"))), quotes.latest_prices())
