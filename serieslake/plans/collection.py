"""Planning price collection: which shops to visit so that no basket item is missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.periods import month_index
from serieslake.plans.quotes import QuoteInputs


def reliable_items(latest: DataFrame) -> DataFrame:
    """Per shop, the items that it had in every month in which it had any."""
    months = latest.groupBy("city_id", "outlet_id", "nu_ano", "nu_mes").agg(F.collect_set("item_code").alias("items"))
    shops = months.groupBy("city_id", "outlet_id").agg(F.collect_list("items").alias("months"))
    common = F.aggregate("months", F.get("months", 0), F.array_intersect)
    return shops.select("city_id", "outlet_id", F.array_sort(common).alias("items"))


def collection_plan(latest: DataFrame, year: int, month: int) -> DataFrame:
    """Per city, a smallest set of shops that reliably have every available item.

    Judged by the twelve months before the given one. Shops with the same items
    count once, so a city has no more choices than the basket has sets of items,
    however many shops it has. The search adds one shop at a time, always one that
    has the first item still missing: some shop of every full set does, so the
    first full set found is a smallest one.
    """
    t, planned = month_index("nu_ano", "nu_mes"), year * 12 + month - 1
    shops = reliable_items(latest.where(t.between(planned - 12, planned - 1)))
    choices = shops.groupBy("city_id", "items").agg(F.count("*").alias("n"), F.min("outlet_id").alias("outlet_id")).checkpoint(eager=True)
    cities = choices.groupBy("city_id").agg(
        F.sum("n").alias("n_shops"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("available")
    )
    by_item = choices.select("city_id", F.explode("items").alias("item_code"), "items", "outlet_id")
    open_ = cities.select("city_id", F.col("available").alias("missing"), F.array().cast("array<bigint>").alias("outlet_ids"))
    done = open_.where(F.size("missing") == 0)
    open_ = open_.where(F.size("missing") > 0).checkpoint(eager=True)
    while not open_.isEmpty():
        step = open_.withColumn("item_code", F.get("missing", 0)).join(by_item, ["city_id", "item_code"]).select(
            "city_id", F.array_except("missing", "items").alias("missing"),
            F.array_sort(F.array_append("outlet_ids", F.col("outlet_id"))).alias("outlet_ids"),
        )
        step = step.groupBy("city_id", "missing").agg(F.min("outlet_ids").alias("outlet_ids")).checkpoint(eager=True)
        full = step.where(F.size("missing") == 0)
        done = done.unionByName(full)
        open_ = step.join(full.select("city_id"), "city_id", "left_anti").checkpoint(eager=True)
    return cities.join(done, "city_id").select(
        "city_id", "n_shops", F.size("available").alias("n_items"), F.size("outlet_ids").alias("n_visits"), "outlet_ids"
    )


def run_collection_plan(spark: SparkSession, root: str) -> DataFrame:
    return collection_plan(QuoteInputs(spark, root).latest_prices(), 2026, 1)
