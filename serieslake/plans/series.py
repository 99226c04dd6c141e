"""Analytics over the published monthly series (basket panel and wage).

Series windows are partitioned by ``cd_serie`` and ordered by a month
index (year * 12 + month - 1), so calendar offsets such as "same month last
year" or "the last twelve months" are RANGE frames over the index: absent
months contribute nothing and never shift the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions.numbers import round_half_even, safe_ratio
from serieslake.functions.periods import month_index
from serieslake.operators.gaps import fill_backward, fill_forward
from serieslake.operators.joins import lookup_join
from serieslake.plans import landing_jobs as L

BASE_PERIOD = (2010, 1)


def _by_month(partition: str = "cd_serie") -> Window:
    return Window.partitionBy(partition).orderBy(month_index("nu_ano", "nu_mes"))


def forward_filled(panel: DataFrame) -> DataFrame:
    """Unfilled panel with the last known value carried forward."""
    out = fill_forward(panel, ["cd_serie"], ["nu_ano", "nu_mes"], "vl_raw", out="vl_filled")
    return out.select("cd_serie", "nu_ano", "nu_mes", "vl_raw", "vl_filled")


def backward_filled(panel: DataFrame) -> DataFrame:
    """Unfilled panel with the next known value carried backward."""
    out = fill_backward(panel, ["cd_serie"], ["nu_ano", "nu_mes"], "vl_raw", out="vl_filled")
    return out.select("cd_serie", "nu_ano", "nu_mes", "vl_raw", "vl_filled")


def year_over_year(basket: DataFrame) -> DataFrame:
    """Change against the same calendar month of the previous year, in percent."""
    year_apart = F.col("nu_ano").cast("bigint") * 1000 + F.col("nu_mes")
    prev = F.first("vl_cesta").over(Window.partitionBy("cd_serie").orderBy(year_apart).rangeBetween(-1000, -1000))
    out = basket.withColumn("vl_prev", prev)
    pct = (F.try_divide("vl_cesta", "vl_prev") - 1) * 100
    return out.select("cd_serie", "nu_ano", "nu_mes", "vl_cesta", "vl_prev", pct.alias("yoy_pct"))


def basket_index(basket: DataFrame, base: tuple[int, int] = BASE_PERIOD) -> DataFrame:
    """Each series as an index, 100 at the base month."""
    at_base = (F.col("nu_ano") == base[0]) & (F.col("nu_mes") == base[1])
    base_value = F.max(F.when(at_base, F.col("vl_cesta"))).over(Window.partitionBy("cd_serie"))
    idx = F.try_divide(F.lit(100) * F.col("vl_cesta"), base_value)
    return basket.select("cd_serie", "nu_ano", "nu_mes", idx.alias("idx"))


def rolling_mean(basket: DataFrame, months: int = 12) -> DataFrame:
    """Mean of the known values in the trailing ``months`` calendar months."""
    w = _by_month().rangeBetween(-(months - 1), 0)
    return basket.select(
        "cd_serie",
        "nu_ano",
        "nu_mes",
        F.count("vl_cesta").over(w).cast("int").alias("n_months"),
        F.avg("vl_cesta").over(w).alias("avg_12m"),
    )


def national_basket_power(wage: DataFrame, basket: DataFrame) -> DataFrame:
    """Mean published basket cost per month and what the wage buys against it."""
    monthly = basket.groupBy("nu_ano", "nu_mes").agg(
        F.count("vl_cesta").alias("n_series"), F.avg("vl_cesta").alias("avg_cesta")
    )
    joined = lookup_join(monthly, F.broadcast(wage.select("nu_ano", "nu_mes", "vl_salario")), ["nu_ano", "nu_mes"])
    return joined.select(
        "nu_ano", "nu_mes", "n_series", "avg_cesta", "vl_salario",
        round_half_even(safe_ratio("vl_salario", "avg_cesta"), 2).alias("vl_poder"),
    )


def series_gap_report(panel: DataFrame) -> DataFrame:
    """Per series: first and last known month, NULL cells between, absent months."""
    idx = month_index("nu_ano", "nu_mes")
    whole = Window.partitionBy("cd_serie")
    known = F.when(F.col("vl_raw").isNotNull(), idx)
    marked = panel.withColumns(
        {"_i": idx, "_first": F.min(known).over(whole), "_last": F.max(known).over(whole)}
    )
    inside = (F.col("_i") > F.col("_first")) & (F.col("_i") < F.col("_last"))
    grouped = marked.groupBy("cd_serie").agg(
        F.first("_first").alias("_first"),
        F.first("_last").alias("_last"),
        F.count("*").alias("n_rows"),
        F.count(F.when(inside & F.col("vl_raw").isNull(), True)).alias("n_null"),
        F.count(F.when(inside, True)).alias("_inside"),
    )
    span = F.col("_last") - F.col("_first") - 1
    return grouped.select(
        "cd_serie",
        (F.floor(F.col("_first") / 12)).cast("int").alias("first_ano"),
        (F.col("_first") % 12 + 1).cast("int").alias("first_mes"),
        (F.floor(F.col("_last") / 12)).cast("int").alias("last_ano"),
        (F.col("_last") % 12 + 1).cast("int").alias("last_mes"),
        "n_rows",
        "n_null",
        F.coalesce(F.greatest(span, F.lit(0)) - F.col("_inside"), F.lit(0)).cast("bigint").alias("n_absent"),
    )


def revision_report(cells: DataFrame) -> DataFrame:
    """Values that a later export changed: first and final file's value per month."""
    old = F.min(F.struct("landed_at", "file_path", "vl_raw"))
    new = F.max(F.struct("landed_at", "file_path", "vl_raw"))
    grouped = cells.groupBy("cd_serie", "nu_ano", "nu_mes").agg(
        F.count_distinct("file_path").alias("_files"), old.alias("_old"), new.alias("_new")
    )
    changed = ~F.col("_old.vl_raw").eqNullSafe(F.col("_new.vl_raw"))
    return grouped.where((F.col("_files") >= 2) & changed).select(
        "cd_serie",
        "nu_ano",
        "nu_mes",
        F.col("_old.vl_raw").alias("old_value"),
        F.col("_new.vl_raw").alias("new_value"),
        F.col("_old.file_path").alias("old_file"),
        F.col("_new.file_path").alias("new_file"),
    )


def wage_adjustments(wage: DataFrame) -> DataFrame:
    """Months where the wage changed, with the previous value and the change.

    The wage has at most one row per calendar month, so its one ordered
    window is bounded by the span of the calendar, not by data volume.
    """
    w = Window.orderBy("nu_ano", "nu_mes")
    marked = wage.withColumns(
        {"vl_prev": F.lag("vl_salario").over(w), "_n": F.row_number().over(w)}
    )
    changed = ~F.col("vl_salario").eqNullSafe(F.col("vl_prev"))
    pct = (F.try_divide("vl_salario", "vl_prev") - 1) * 100
    return marked.where((F.col("_n") > 1) & changed).select(
        "nu_ano", "nu_mes", "vl_prev", "vl_salario", pct.alias("pct")
    )


# ------------------------------------------------------------ entry points


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return L.landing_lines(spark, root)


def _basket(spark: SparkSession, root: str) -> DataFrame:
    return L.trusted_basket(L.raw_basket(_lines(spark, root)))


def _panel(spark: SparkSession, root: str) -> DataFrame:
    return L.basket_panel(L.raw_basket(_lines(spark, root)))


def _wage(spark: SparkSession, root: str) -> DataFrame:
    return L.trusted_wage(L.raw_wage(_lines(spark, root)))


def run_fill_forward(spark: SparkSession, root: str) -> DataFrame:
    return forward_filled(_panel(spark, root))


def run_fill_backward(spark: SparkSession, root: str) -> DataFrame:
    return backward_filled(_panel(spark, root))


def run_yoy_basket_change(spark: SparkSession, root: str) -> DataFrame:
    return year_over_year(_basket(spark, root))


def run_basket_index(spark: SparkSession, root: str) -> DataFrame:
    return basket_index(_basket(spark, root))


def run_rolling_12m_basket(spark: SparkSession, root: str) -> DataFrame:
    return rolling_mean(_basket(spark, root))


def run_national_basket_power(spark: SparkSession, root: str) -> DataFrame:
    return national_basket_power(_wage(spark, root), _basket(spark, root))


def run_series_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return series_gap_report(_panel(spark, root))


def run_revision_report(spark: SparkSession, root: str) -> DataFrame:
    return revision_report(L.typed_basket_cells(L.raw_basket(_lines(spark, root))))


def run_wage_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return wage_adjustments(_wage(spark, root))
