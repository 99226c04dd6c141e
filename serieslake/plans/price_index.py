"""A monthly price index per city from collected quotes.

Few shops are visited two months in a row, and a month seldom prices every
item, so plain averages move with what happened to be priced. The index is
instead fitted jointly: within a city, the log price of an item in a month is
the item's level plus the month's level. The month levels, relative to the
city's first month, are the index. Quotes ten or more times away from the
item's median of the year (misplaced decimal points) are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions.periods import month_index
from serieslake.operators.twoway import fit_two_way
from serieslake.plans.quotes import QuoteInputs

BASE = 100.0
OUTLIER_FACTOR = 10.0


def plausible_prices(latest: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Quotes within ``factor`` of the median price of their item and year."""
    typical = latest.groupBy("item_code", "nu_ano").agg(F.percentile("price_value", F.lit(0.5)).alias("typical"))
    share = F.col("price_value") / F.col("typical")
    return latest.join(typical, ["item_code", "nu_ano"]).where((share < factor) & (share > 1 / factor)).drop("typical")


def city_price_index(latest: DataFrame, base: float = BASE) -> DataFrame:
    """Index per city and month, ``base`` in the city's first month.

    Every month from a city's first to its last has a row. A month without
    quotes (``n_items`` 0), or whose items were priced in no month that is
    linked to the first one, keeps the index of the month before.
    """
    prices = plausible_prices(latest).withColumn("t", month_index("nu_ano", "nu_mes"))
    cells = prices.groupBy("city_id", "t", "item_code").agg(F.avg(F.log("price_value")).alias("y"))
    cells = cells.select(F.struct("city_id", "t").alias("month"), "city_id", "item_code", "y")
    fit = fit_two_way(cells, "month", ["city_id", "item_code"], "y").units
    levels = fit.select("month.*", "a", F.col("component.t").alias("linked_to"), F.col("n_rows").alias("n_items"))
    # A component carries its earliest month's name, so the first month's component is named after it.
    spans = levels.groupBy("city_id").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.min_by("a", "t").alias("start"))
    months = spans.withColumn("t", F.explode(F.sequence("first", "last"))).join(levels, ["city_id", "t"], "left")
    change = F.when(F.col("linked_to") == F.col("first"), F.col("a") - F.col("start"))
    so_far = Window.partitionBy("city_id").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "city_id",
        F.floor(F.col("t") / 12).cast("int").alias("nu_ano"),
        (F.col("t") % 12 + 1).cast("int").alias("nu_mes"),
        F.coalesce("n_items", F.lit(0).cast("bigint")).alias("n_items"),
        (F.lit(base) * F.exp(F.last(change, ignorenulls=True).over(so_far))).alias("price_index"),
    )


def run_city_price_index(spark: SparkSession, root: str) -> DataFrame:
    return city_price_index(QuoteInputs(spark, root).latest_prices())
