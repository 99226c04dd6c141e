"""Shop prices over time and between shops: every version of a price, the
cheapest place for the full basket, repaired quotes and wide price sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions.numbers import parse_locale_number, strip_outer_space
from serieslake.functions.periods import period_month, period_year, utc_date
from serieslake.functions.text import strip_prefix
from serieslake.lake import Lake
from serieslake.operators.headers import value_columns
from serieslake.operators.latest import latest_per_key
from serieslake.operators.reshape import unpivot_panel
from serieslake.plans.quotes import CLEAN_COLUMNS, QUOTE_KEY, QuoteInputs, item_wide_panel

HISTORY = ("trusted", "tb_cotacao_historico")
REPAIRED = ("trusted", "tb_cotacao_reparada")
CITY_MONTH = ["city_id", "nu_ano", "nu_mes"]
# Digits with a dot before exactly two decimals, as in 12.50.
DOT_DECIMAL = r"^[0-9]+[.][0-9]{2}$"
# A real month such as 03/2021 and a price such as 1.234,50: cleaning reads them right.
PLAIN_PERIOD = r"^(0?[1-9]|1[0-2])/[0-9]{4}$"
PLAIN_PRICE = r"^[0-9.]*[0-9],[0-9]+$"


def price_history(clean: DataFrame) -> DataFrame:
    """Every version of a shop's price with the time span in which it held.

    A version holds from its entry to the entry of the next one. Of versions
    entered at the same moment, the greatest ``quote_id`` counts.
    """
    narrow = clean.select(*QUOTE_KEY, "entered_at", "quote_id", "price_value")
    versions = latest_per_key(narrow, [*QUOTE_KEY, "entered_at"], ["quote_id"])
    following = F.lead("entered_at").over(Window.partitionBy(*QUOTE_KEY).orderBy("entered_at"))
    return versions.withColumn("valid_to", following).select(
        *QUOTE_KEY, "quote_id", "price_value", F.col("entered_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _basket_sum(cost: Column) -> Column:
    """The sum of the items' costs, added in item order so that equal baskets cost exactly the same."""
    by_item = F.array_sort(F.collect_list(F.struct("item_code", cost.alias("cost"))))
    return F.aggregate(by_item, F.lit(0.0), lambda total, item: total + item["cost"])


def cheapest_basket(latest: DataFrame, items: DataFrame) -> DataFrame:
    """Per city and month, the cheapest full basket in one shop and over all shops."""
    n_items = items.select(F.count("*")).scalar()
    quantities = items.select("item_code", "monthly_quantity")
    cost = F.col("monthly_quantity") * F.col("price_value")
    shops = latest.join(quantities, "item_code").groupBy(*CITY_MONTH, "outlet_id").agg(
        F.count("*").alias("n"), _basket_sum(cost).alias("cost")
    )
    one_shop = shops.where(F.col("n") == n_items).groupBy(*CITY_MONTH).agg(
        F.min(F.struct("cost", "outlet_id")).alias("best"), F.count("*").alias("n_full_shops")
    )
    lowest = latest.groupBy(*CITY_MONTH, "item_code").agg(F.min("price_value").alias("price_value"))
    mixed = lowest.join(quantities, "item_code").groupBy(*CITY_MONTH).agg(
        F.count("*").alias("n"), _basket_sum(cost).alias("mixed_cost")
    )
    return mixed.where(F.col("n") == n_items).join(one_shop, CITY_MONTH, "left").select(
        *CITY_MONTH, F.col("best.outlet_id").alias("outlet_id"), F.col("best.cost").alias("one_shop_cost"),
        F.coalesce("n_full_shops", F.lit(0).cast("bigint")).alias("n_full_shops"), "mixed_cost",
    )


def repaired_quotes(quotes: DataFrame, items: DataFrame) -> DataFrame:
    """Quotes whose month or price cleaning rejects or misreads, with the certain values.

    A junk period becomes the month of collection. ``R$`` before a price is
    dropped, and the dot in ``12.50`` is read as the decimal mark. Quotes in
    the usual format need no repair, so they are passed over before any parsing.
    """
    plain = F.col("period").rlike(PLAIN_PERIOD) & F.col("price").rlike(PLAIN_PRICE)
    month, year = period_month("period"), period_year("period")
    real = F.coalesce(month.between(1, 12) & year.isNotNull(), F.lit(False))
    day, read = utc_date("collected_at"), parse_locale_number("price")
    bare = F.regexp_replace(strip_outer_space("price"), r"^R\$\s*", "")
    price = F.when(bare.rlike(DOT_DECIMAL), bare.try_cast("double")).otherwise(parse_locale_number(bare))
    fixed = quotes.where(~F.coalesce(plain, F.lit(False))).withColumns(
        {
            "nu_ano": F.when(real, year).otherwise(F.year(day)),
            "nu_mes": F.when(real, month).otherwise(F.month(day)),
            "price_value": price,
        }
    ).withColumns(
        {
            "period_fixed": ~(F.col("nu_ano").eqNullSafe(year) & F.col("nu_mes").eqNullSafe(month)),
            "price_fixed": ~F.col("price_value").eqNullSafe(read),
        }
    )
    kept = fixed.where((F.col("period_fixed") | F.col("price_fixed")) & (F.col("price_value") > 0))
    known = kept.join(items.select("item_code"), "item_code", "left_semi")
    return known.dropDuplicates(["quote_id"]).select(*CLEAN_COLUMNS, "period_fixed", "price_fixed")


def unpivot_sheet(sheet: DataFrame, ids: Sequence[str], prefix: str = "item_") -> DataFrame:
    """One row per sheet row and column named ``<prefix><item code>``; empty cells stay NULL."""
    long = unpivot_panel(sheet, ids, value_columns(sheet, prefix), "_label", "vl_preco")
    return long.select(*ids, strip_prefix("_label", prefix).cast("int").alias("item_code"), "vl_preco")


# ------------------------------------------------------------ entry points


def run_quote_price_history(spark: SparkSession, root: str) -> DataFrame:
    history = price_history(QuoteInputs(spark, root).clean())
    return Lake.fresh(spark).create_zones().overwrite(history, *HISTORY, partition_by=["nu_ano"]).select(*history.columns)


def run_cheapest_basket_shop(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return cheapest_basket(q.latest_prices(), q.items)


def run_quote_repair(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return Lake.fresh(spark).create_zones().overwrite(repaired_quotes(q.quotes, q.items), *REPAIRED)


def run_price_sheet_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_sheet(item_wide_panel(QuoteInputs(spark, root).cell_prices()), CITY_MONTH)
