"""City-level views built on the collected-price panels.

The top-k ranking carries its limit into the window, so Spark keeps only k
rows per group on each side of the shuffle; ranks within a state are
computed from per-value counts, so a state with many cities is never
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.operators.joins import lookup_join
from serieslake.operators.ranking import rank_desc
from serieslake.plans.quotes import QuoteInputs


def state_month_basket(costs: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Per state and month: spread of complete basket costs across its cities."""
    complete = costs.where(F.col("basket_cost").isNotNull())
    located = lookup_join(complete, cities.select("city_id", "state_id"), ["city_id"])
    grouped = located.groupBy("state_id", "nu_ano", "nu_mes").agg(
        F.count("*").alias("n_cities"),
        F.avg("basket_cost").alias("avg_basket"),
        F.min("basket_cost").alias("min_basket"),
        F.max("basket_cost").alias("max_basket"),
    )
    named = lookup_join(grouped, states.select("state_id", "state_code"), ["state_id"])
    return named.select(
        "state_id", "state_code", "nu_ano", "nu_mes", "n_cities", "avg_basket", "min_basket", "max_basket"
    )


def top_cities_power_month(power: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k cities whose wage buys the most baskets."""
    valued = power.where(F.col("vl_poder").isNotNull())
    w = Window.partitionBy("nu_ano", "nu_mes").orderBy(F.desc("vl_poder"), F.asc("city_id"))
    ranked = valued.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return ranked.select("nu_ano", "nu_mes", "pos", "city_id", "vl_poder")


def power_rank_within_state(power: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank of each city's monthly purchasing power within its state (ties share)."""
    valued = lookup_join(
        power.where(F.col("vl_poder").isNotNull()).select("city_id", "nu_ano", "nu_mes", "vl_poder"),
        cities.select("city_id", "state_id"),
        ["city_id"],
    )
    ranked = rank_desc(valued, ["state_id", "nu_ano", "nu_mes"], "vl_poder", "rank_in_state", "n_in_state")
    return ranked.select(
        "state_id", "nu_ano", "nu_mes", "city_id", "vl_poder",
        F.col("rank_in_state").cast("int"), F.col("n_in_state").cast("int"),
    )


def item_seasonality(cell_prices: DataFrame) -> DataFrame:
    """Mean ratio of an item's monthly price to its city's annual mean, by month."""
    year = Window.partitionBy("city_id", "item_code", "nu_ano")
    ratios = cell_prices.withColumn("_ratio", F.try_divide("avg_price", F.avg("avg_price").over(year)))
    return ratios.groupBy("item_code", "nu_mes").agg(
        F.count("*").alias("n_ratios"), F.avg("_ratio").alias("seasonal_factor")
    )


def basket_item_shares(cell_prices: DataFrame, items: DataFrame) -> DataFrame:
    """Each item's share of a city's complete monthly basket cost.

    Item costs and their city-month total come from one pass: a window over
    each (city, month) holds at most one row per basket item.
    """
    n_items = items.select(F.count("*")).scalar()
    weighted = lookup_join(
        cell_prices.select("city_id", "item_code", "nu_ano", "nu_mes", "avg_price"),
        items.select("item_code", "monthly_quantity"),
        ["item_code"],
    ).withColumn("item_cost", F.col("monthly_quantity") * F.col("avg_price"))
    month = Window.partitionBy("city_id", "nu_ano", "nu_mes")
    totals = weighted.withColumns(
        {"_n": F.count("*").over(month), "_total": F.sum("item_cost").over(month)}
    )
    return totals.where(F.col("_n") == n_items).select(
        "city_id", "nu_ano", "nu_mes", "item_code", "item_cost",
        F.try_divide("item_cost", "_total").alias("share"),
    )


def basket_share_shift(shares: DataFrame, k: int = 3) -> DataFrame:
    """Per city and year, the k items whose mean basket share moved most
    against the previous year (ties by smaller item code).

    Shares are first averaged per (city, item, year); the previous year is
    found by calendar year, so a missing year leaves the change NULL and
    the item out of the ranking.
    """
    yearly = shares.groupBy("city_id", "item_code", "nu_ano").agg(F.avg("share").alias("share"))
    prev = F.first("share").over(Window.partitionBy("city_id", "item_code").orderBy("nu_ano").rangeBetween(-1, -1))
    moved = yearly.withColumn("share_prev", prev).withColumn("change", F.col("share") - F.col("share_prev"))
    moved = moved.where(F.col("change").isNotNull())
    order = Window.partitionBy("city_id", "nu_ano").orderBy(F.desc(F.abs("change")), F.asc("item_code"))
    ranked = moved.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k)
    return ranked.select("city_id", "nu_ano", "pos", "item_code", "share_prev", "share", "change")


# ------------------------------------------------------------ entry points


def run_state_month_basket(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return state_month_basket(q.basket_cost(), q.table("cities"), q.table("states"))


def run_top_cities_power_month(spark: SparkSession, root: str) -> DataFrame:
    return top_cities_power_month(QuoteInputs(spark, root).power())


def run_power_rank_within_state(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return power_rank_within_state(q.power(), q.table("cities"))


def run_item_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return item_seasonality(QuoteInputs(spark, root).cell_prices())


def run_basket_item_shares(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return basket_item_shares(q.cell_prices(), q.items)


def run_basket_share_shift(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return basket_share_shift(basket_item_shares(q.cell_prices(), q.items))
