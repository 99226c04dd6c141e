"""Shop price quotes: typing, cleaning, de-duplication and price panels.

Quotes are the largest and most skewed table: one capital city holds a
large share of all rows. Every aggregation here is an ordinary hash
aggregate, so Spark combines rows map-side before shuffling; the only
full-size shuffle is the one that resolves each (outlet, item, month) to
its latest entry, and its key includes the outlet, so a hot city spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.numbers import parse_locale_number, round_half_even, safe_ratio
from serieslake.functions.periods import month_end, period_month, period_year
from serieslake.lake import Lake
from serieslake.operators.groups import group_number, stored_groups
from serieslake.operators.gaps import fill_neighbour_mean
from serieslake.operators.joins import lookup_join
from serieslake.operators.latest import latest_per_key
from serieslake.operators.reshape import pivot_values
from serieslake.plans import landing_jobs
from serieslake.sources.tables import read_table

CLEAN_COLUMNS = [
    "quote_id", "city_id", "outlet_id", "item_code", "nu_ano", "nu_mes",
    "price_value", "collected_at", "entered_at",
]
QUOTE_KEY = ["city_id", "outlet_id", "item_code", "nu_ano", "nu_mes"]
CELL_KEY = ["city_id", "item_code", "nu_ano", "nu_mes"]
CLEAN_TABLE = ("trusted", "tb_cotacao")
CURRENT = ("trusted", "tb_cotacao_atual")
CITY_GROUP = "nu_grupo"
CURRENT_PARTS = ["nu_ano", CITY_GROUP]
# Groups of cities in a new table of current quotes, which keeps their number.
CITY_GROUPS = 8
QUARANTINE_TABLE = ("quarantine", "tb_cotacao_invalida")


# ------------------------------------------------------------------ typing


def parse_prices(quotes: DataFrame) -> DataFrame:
    """quote_id, price as stored, price_value; junk prices are NULL."""
    return quotes.select("quote_id", "price", parse_locale_number("price").alias("price_value"))


def parse_periods(quotes: DataFrame) -> DataFrame:
    """quote_id, period as stored, integer nu_mes and nu_ano; junk is NULL."""
    return quotes.select(
        "quote_id", "period", period_month("period").alias("nu_mes"), period_year("period").alias("nu_ano")
    )


def typed_quotes(quotes: DataFrame, items: DataFrame) -> DataFrame:
    """Quotes with parsed fields and ``reason``: NULL when valid, else the first
    failed check (``period``, ``price``, ``item``)."""
    known = items.select("item_code", F.lit(True).alias("_known"))
    typed = quotes.withColumns(
        {
            "nu_mes": period_month("period"),
            "nu_ano": period_year("period"),
            "price_value": parse_locale_number("price"),
        }
    )
    typed = lookup_join(typed, known, ["item_code"], how="left")
    reason = (
        F.when(~F.coalesce(F.col("nu_mes").between(1, 12), F.lit(False)) | F.col("nu_ano").isNull(), "period")
        .when(~F.coalesce(F.col("price_value") > 0, F.lit(False)), "price")
        .when(F.col("_known").isNull(), "item")
    )
    return typed.withColumn("reason", reason).drop("_known")


def clean_quotes(quotes: DataFrame, items: DataFrame) -> DataFrame:
    """Valid quotes only (repeats stay repeated), typed; the note is dropped."""
    return typed_quotes(quotes, items).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)


def invalid_quotes(quotes: DataFrame, items: DataFrame) -> DataFrame:
    """Invalid quotes as stored, with the reason they failed."""
    return typed_quotes(quotes, items).where(F.col("reason").isNotNull()).select(
        *quotes.columns, "reason"
    )


def latest_quotes(clean: DataFrame) -> DataFrame:
    """One row per outlet, item and month: the greatest (entered_at, quote_id).

    Exact resubmissions are identical rows, so they collapse without a
    separate de-duplication pass. Running it on its own output is a no-op.
    """
    return latest_per_key(clean, QUOTE_KEY, ["entered_at", "quote_id"]).select(*CLEAN_COLUMNS)


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new quotes into a current-quotes table: latest entry wins per key."""
    return latest_quotes(current.select(*CLEAN_COLUMNS).unionByName(updates.select(*CLEAN_COLUMNS)))


def by_city_group(lake: Lake, rows: DataFrame) -> DataFrame:
    """Rows with the group of their city in the lake's current-quotes table."""
    groups = lake.exists(*CURRENT) and stored_groups(lake, *CURRENT, CITY_GROUP)
    return rows.withColumn(CITY_GROUP, group_number("city_id", groups or CITY_GROUPS))


def for_parts(lake: Lake, rows: DataFrame) -> DataFrame:
    """Stored rows for the partitions they replace, each partition's in few tasks.

    Else every task would write a file into every partition, and the number of
    files would grow faster than the table.
    """
    return by_city_group(lake, rows).hint("rebalance", *CURRENT_PARTS).checkpoint(eager=True)


def touched_parts(cells: DataFrame) -> DataFrame:
    """The partitions that cells lie in, a few per year: a join with them skips all other folders."""
    return F.broadcast(cells.select(*CURRENT_PARTS).distinct())


def merge_current(lake: Lake, valid: DataFrame) -> DataFrame:
    """Merge valid quotes into the lake's current-quotes table, latest entry winning.

    Returns the cells (``CELL_KEY`` and group) that the quotes belong to. Only
    the years and groups of cities with new quotes are rewritten.
    """
    valid = by_city_group(lake, valid.select(*CLEAN_COLUMNS))
    cells = valid.select(*CELL_KEY, CITY_GROUP).distinct().checkpoint(eager=True)
    lake.create_empty(valid, *CURRENT, partition_by=CURRENT_PARTS)
    stored = lake.table(*CURRENT).join(touched_parts(cells), CURRENT_PARTS, "left_semi")
    lake.overwrite_partitions(for_parts(lake, merge_latest(stored, valid)), *CURRENT)
    return cells


# ------------------------------------------------------------ price panels


def city_item_month_price(latest: DataFrame) -> DataFrame:
    """Count, mean, min and max price per city, item and month."""
    return latest.groupBy(*CELL_KEY).agg(
        F.count("*").alias("n_quotes"),
        F.avg("price_value").alias("avg_price"),
        F.min("price_value").alias("min_price"),
        F.max("price_value").alias("max_price"),
    )


def city_item_month_median(latest: DataFrame) -> DataFrame:
    """Exact median price per city, item and month.

    ``percentile`` keeps a value-to-count map per group and merges maps
    across partitions, so a group's rows never meet in one task; its size is
    the number of distinct prices, not of quotes.
    """
    return latest.groupBy(*CELL_KEY).agg(
        F.count("*").alias("n_quotes"),
        F.percentile("price_value", F.lit(0.5)).alias("median_price"),
    )


def city_basket_cost(cell_prices: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly basket cost per city; NULL unless every basket item was priced."""
    n_items = items.select(F.count("*")).scalar()
    weighted = lookup_join(
        cell_prices.select(*CELL_KEY, "avg_price"),
        items.select("item_code", "monthly_quantity"),
        ["item_code"],
    )
    per_month = weighted.groupBy("city_id", "nu_ano", "nu_mes").agg(
        F.count_distinct("item_code").cast("int").alias("items_priced"),
        F.sum(F.col("monthly_quantity") * F.col("avg_price")).alias("_cost"),
    )
    return per_month.select(
        "city_id",
        "nu_ano",
        "nu_mes",
        "items_priced",
        F.when(F.col("items_priced") == n_items, F.col("_cost")).alias("basket_cost"),
    )


def city_basket_fill(costs: DataFrame) -> DataFrame:
    """Incomplete months take the mean of the nearest complete months."""
    filled = fill_neighbour_mean(costs, ["city_id"], ["nu_ano", "nu_mes"], "basket_cost", out="basket_filled")
    return filled.select(
        "city_id",
        "nu_ano",
        "nu_mes",
        "basket_cost",
        "basket_filled",
        (F.col("basket_cost").isNull() & F.col("basket_filled").isNotNull()).alias("filled"),
    )


def city_power(filled: DataFrame, wage: DataFrame) -> DataFrame:
    """Baskets one month's wage buys per city, from collected prices."""
    joined = lookup_join(
        filled.select("city_id", "nu_ano", "nu_mes", "basket_filled"),
        F.broadcast(wage.select("nu_ano", "nu_mes", "vl_salario")),
        ["nu_ano", "nu_mes"],
    )
    return joined.select(
        "city_id",
        "nu_ano",
        "nu_mes",
        "vl_salario",
        "basket_filled",
        month_end("nu_ano", "nu_mes").alias("dt_data"),
        round_half_even(safe_ratio("vl_salario", "basket_filled"), 2).alias("vl_poder"),
    )


# Working hours in a month at the wage floor (44 hours a week).
MONTHLY_WORK_HOURS = 220


def basket_work_hours(filled: DataFrame, wage: DataFrame, hours: int = MONTHLY_WORK_HOURS) -> DataFrame:
    """Hours of work at the wage floor needed to buy each city's monthly basket."""
    joined = lookup_join(
        filled.select("city_id", "nu_ano", "nu_mes", "basket_filled"),
        F.broadcast(wage.select("nu_ano", "nu_mes", "vl_salario")),
        ["nu_ano", "nu_mes"],
    )
    needed = safe_ratio(F.col("basket_filled") * F.lit(hours), "vl_salario")
    return joined.select(
        "city_id", "nu_ano", "nu_mes", "basket_filled", "vl_salario",
        round_half_even(needed, 2).alias("work_hours"),
    )


# Item codes of the monthly food basket.
BASKET_CODES = list(range(1, 14))


def item_wide_panel(cell_prices: DataFrame) -> DataFrame:
    """One row per city and month, one ``item_NN`` column per basket item."""
    return pivot_values(
        cell_prices,
        ["city_id", "nu_ano", "nu_mes"],
        "item_code",
        BASKET_CODES,
        "avg_price",
        names=[f"item_{c:02d}" for c in BASKET_CODES],
    )


# ------------------------------------------------------ shared inputs


class QuoteInputs:
    """The quote tables of one data set folder and the panels built on them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.quotes = read_table(spark, root, "price_quotes")
        self.items = read_table(spark, root, "basket_items")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def clean(self) -> DataFrame:
        return clean_quotes(self.quotes, self.items)

    def latest(self) -> DataFrame:
        return latest_quotes(self.clean())

    def latest_prices(self) -> DataFrame:
        """Latest entries with only the columns price panels use, so the
        scan skips the rest."""
        narrow = self.clean().select(*QUOTE_KEY, "entered_at", "quote_id", "price_value")
        return latest_per_key(narrow, QUOTE_KEY, ["entered_at", "quote_id"])

    def cell_prices(self) -> DataFrame:
        return city_item_month_price(self.latest_prices())

    def basket_cost(self) -> DataFrame:
        return city_basket_cost(self.cell_prices(), self.items)

    def basket_fill(self) -> DataFrame:
        return city_basket_fill(self.basket_cost())

    def wage(self) -> DataFrame:
        return landing_jobs.trusted_wage(landing_jobs.raw_wage(self.table("landing_lines")))

    def power(self) -> DataFrame:
        return city_power(self.basket_fill(), self.wage())


# ------------------------------------------------------------ entry points


def run_quote_price_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_prices(read_table(spark, root, "price_quotes"))


def run_quote_period_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_periods(read_table(spark, root, "price_quotes"))


def run_quote_clean(spark: SparkSession, root: str) -> DataFrame:
    """Write invalid quotes to quarantine and valid ones to the clean table."""
    q = QuoteInputs(spark, root)
    lake = Lake.fresh(spark).create_zones()
    lake.overwrite(invalid_quotes(q.quotes, q.items), *QUARANTINE_TABLE)
    return lake.overwrite(q.clean(), *CLEAN_TABLE, partition_by=["nu_ano"]).select(*CLEAN_COLUMNS)


def run_quote_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge the clean quotes into the current-quotes table of a new lake."""
    lake = Lake.fresh(spark).create_zones()
    merge_current(lake, QuoteInputs(spark, root).clean())
    return lake.table(*CURRENT).select(*CLEAN_COLUMNS)


def run_city_item_month_price(spark: SparkSession, root: str) -> DataFrame:
    return QuoteInputs(spark, root).cell_prices()


def run_city_item_month_median(spark: SparkSession, root: str) -> DataFrame:
    return city_item_month_median(QuoteInputs(spark, root).latest_prices())


def run_city_basket_cost(spark: SparkSession, root: str) -> DataFrame:
    return QuoteInputs(spark, root).basket_cost()


def run_city_basket_fill(spark: SparkSession, root: str) -> DataFrame:
    return QuoteInputs(spark, root).basket_fill()


def run_city_power_from_quotes(spark: SparkSession, root: str) -> DataFrame:
    return QuoteInputs(spark, root).power()


def run_basket_work_hours(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return basket_work_hours(q.basket_fill(), q.wage())


def run_city_month_item_wide(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return item_wide_panel(q.cell_prices())
