"""Reports on the published series: what became of every landed value, losses
of purchasing power, seasonal adjustment and distance from collected prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions.periods import month_index, period_month, period_year
from serieslake.operators.gaps import fill_neighbour_mean
from serieslake.plans import landing_jobs as L
from serieslake.plans.landing_checks import run_published_vs_collected_basket


def reconciliation(wage: DataFrame, basket: DataFrame) -> DataFrame:
    """Per landing file, how many of its raw cells reached the trusted tables, and why others did not."""
    period = [period_year("data").alias("ano"), period_month("data").alias("mes")]
    early = (F.col("ano") < L.WAGE_CUTOFF[0]) | ((F.col("ano") == L.WAGE_CUTOFF[0]) & (F.col("mes") < L.WAGE_CUTOFF[1]))
    code = L.series_code("series_header")
    cells = wage.select("file_path", "landed_at", F.lit(True).alias("wage"), F.lit(None).cast("bigint").alias("serie"), *period).unionByName(
        basket.select("file_path", "landed_at", F.lit(False).alias("wage"), code.alias("serie"), *period)
    )
    fate = (
        F.when(~F.col("wage") & F.col("serie").isNull(), "n_no_series")
        .when(F.col("ano").isNull() | F.col("mes").isNull(), "n_no_period")
        .when(F.col("wage") & early, "n_before_cutoff")
        .otherwise("valid")
    )
    cells = cells.withColumn("fate", fate)
    lost = ["n_no_series", "n_no_period", "n_before_cutoff"]
    files = cells.groupBy("file_path").agg(
        F.count("*").alias("n_cells"), *[F.count_if(F.col("fate") == name).alias(name) for name in (*lost, "valid")]
    )
    winners = cells.where("fate = 'valid'").groupBy("wage", "serie", "ano", "mes").agg(
        F.max(F.struct("landed_at", "file_path"))["file_path"].alias("file_path")
    )
    used = winners.groupBy("file_path").agg(F.count("*").alias("used"))
    n_used = F.coalesce("used", F.lit(0).cast("bigint"))
    return files.join(used, "file_path", "left").select(
        "file_path", "n_cells", *lost, (F.col("valid") - n_used).alias("n_superseded"), n_used.alias("n_used")
    )


def power_loss_spells(power: DataFrame) -> DataFrame:
    """Stretches in which a series' purchasing power stayed below its earlier best.

    Each row that reaches the best so far opens a group, which the lower rows
    after it join; a group with lower rows is a spell.
    """
    by_month = Window.partitionBy("cd_serie").orderBy("nu_ano", "nu_mes")
    best = F.max("vl_poder_compra").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    rows = power.where(F.col("vl_poder_compra").isNotNull()).withColumn(
        "low", F.coalesce(F.col("vl_poder_compra") < best, F.lit(False))
    )
    rows = rows.withColumn("peak", F.count_if(~F.col("low")).over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
    at = F.struct("nu_ano", "nu_mes", "vl_poder_compra")
    groups = rows.groupBy("cd_serie", "peak").agg(
        F.min(F.when(~F.col("low"), at)).alias("top"),
        F.min(F.when(F.col("low"), at)).alias("start"),
        F.min(F.when(F.col("low"), F.struct("vl_poder_compra", "nu_ano", "nu_mes"))).alias("least"),
        F.count_if("low").cast("int").alias("n_months"),
    )
    groups = groups.withColumn("back", F.lead("top").over(Window.partitionBy("cd_serie").orderBy("peak")))
    return groups.where("n_months > 0").selectExpr(
        "cd_serie", "start.nu_ano AS start_ano", "start.nu_mes AS start_mes",
        "top.nu_ano AS peak_ano", "top.nu_mes AS peak_mes", "top.vl_poder_compra AS peak_poder",
        "least.nu_ano AS low_ano", "least.nu_mes AS low_mes", "least.vl_poder_compra AS low_poder",
        "n_months", "back.nu_ano AS back_ano", "back.nu_mes AS back_mes",
    )


def seasonally_adjusted(panel: DataFrame) -> DataFrame:
    """Each basket series without its usual seasonal swing.

    The trend is a centred twelve-month mean; a calendar month's factor is its
    mean ratio to the trend, scaled so that the twelve factors average 1.
    """
    filled = fill_neighbour_mean(panel, ["cd_serie"], ["nu_ano", "nu_mes"], "vl_raw", out="vl_cesta")
    series = Window.partitionBy("cd_serie")
    rows = filled.withColumn("t", month_index("nu_ano", "nu_mes")).where(F.col("t").isNotNull())
    first = F.min(F.when(F.col("vl_raw").isNotNull(), F.col("t"))).over(series)
    rows = rows.withColumn("first", first).where("t >= first")
    inner, outer = (series.orderBy("t").rangeBetween(-n, n) for n in (5, 6))
    trend = F.when(
        F.count("vl_cesta").over(outer) == 13, (F.sum("vl_cesta").over(inner) + F.sum("vl_cesta").over(outer)) / 24
    )
    rows = rows.withColumn("ratio", F.try_divide("vl_cesta", trend))
    factors = rows.groupBy("cd_serie", "nu_mes").agg(F.avg("ratio").alias("raw"))
    complete = F.count("raw").over(series) == 12
    factors = factors.select(
        "cd_serie", "nu_mes", F.when(complete, F.try_divide("raw", F.avg("raw").over(series))).alias("seasonal_factor")
    )
    return rows.join(factors, ["cd_serie", "nu_mes"]).select(
        "cd_serie", "nu_ano", "nu_mes", "vl_cesta", "seasonal_factor",
        F.try_divide("vl_cesta", "seasonal_factor").alias("vl_adjusted"),
    )


def divergence_runs(compared: DataFrame, band: float = 20.0, min_months: int = 6) -> DataFrame:
    """Stretches of months in which a series' mean difference over a year stays beyond ``band`` percent."""
    known = compared.where(F.col("diff_pct").isNotNull()).select(
        "cd_serie", "city_id", month_index("nu_ano", "nu_mes").alias("t"), "diff_pct"
    )
    spans = known.groupBy("cd_serie", "city_id").agg(F.sequence(F.min("t"), F.max("t")).alias("t")).withColumn("t", F.explode("t"))
    year = Window.partitionBy("cd_serie").orderBy("t").rangeBetween(-11, 0)
    months = spans.join(known.drop("city_id"), ["cd_serie", "t"], "left").withColumn("avg_diff", F.avg("diff_pct").over(year))
    far = months.where(F.abs("avg_diff") > band).withColumn("side", F.signum("avg_diff"))
    place = F.row_number().over(Window.partitionBy("cd_serie", "side").orderBy("t"))
    runs = far.withColumn("run", F.col("t") - place).groupBy("cd_serie", "city_id", "side", "run").agg(
        F.min("t").alias("a"), F.max("t").alias("b"), F.count("*").cast("int").alias("n_months"),
        F.max_by("avg_diff", F.abs("avg_diff")).alias("peak_diff"),
    )
    return runs.where(F.col("n_months") >= min_months).selectExpr(
        "cd_serie", "city_id", "int(a div 12) AS first_ano", "int(a % 12 + 1) AS first_mes",
        "int(b div 12) AS last_ano", "int(b % 12 + 1) AS last_mes", "n_months", "peak_diff",
    )


# ------------------------------------------------------------ entry points


def run_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    lines = L.landing_lines(spark, root)
    return reconciliation(L.raw_wage(lines), L.raw_basket(lines))


def run_power_loss_spells(spark: SparkSession, root: str) -> DataFrame:
    lines = L.landing_lines(spark, root)
    return power_loss_spells(L.purchasing_power(L.trusted_wage(L.raw_wage(lines)), L.trusted_basket(L.raw_basket(lines))))


def run_basket_seasonal_adjust(spark: SparkSession, root: str) -> DataFrame:
    return seasonally_adjusted(L.basket_panel(L.raw_basket(L.landing_lines(spark, root))))


def run_published_collected_divergence(spark: SparkSession, root: str) -> DataFrame:
    return divergence_runs(run_published_vs_collected_basket(spark, root))
