"""Checks on landing files before they are trusted, and links to the city list.

A file is never gathered into one row: per-file facts are aggregates over
its lines, and identical files are found by an order-aware digest of their
lines, then confirmed line by line against one candidate each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions.numbers import strip_outer_space
from serieslake.functions.periods import period_month, period_year
from serieslake.functions.text import fold_name, slug_name
from serieslake.operators.joins import lookup_join
from serieslake.plans import landing_jobs as L
from serieslake.plans.quotes import QuoteInputs
from serieslake.sources.landing import BASKET_PREFIX, split_lines

# A number in the export dialect: optional '-', digits in groups of three
# separated by '.', optional ',' and decimals.
LOCAL_NUMBER = r"^-?[0-9]{1,3}([.][0-9]{3})*(,[0-9]+)?$"
FOOTER = "Fonte"
HEADER_FIRST = "Data"
DIGEST = ["_n", "_d1", "_d2"]


def _valid_period(cell: F.Column) -> F.Column:
    return period_month(cell).between(1, 12) & period_year(cell).isNotNull()


def series_header_parse(lines: DataFrame) -> DataFrame:
    """Every distinct packed header cell split into its parts and a column name."""
    split = split_lines(lines).where(F.col("line_no") == 1)
    heads = split.select(F.explode(F.slice("cells", 2, 1 << 30)).alias("series_header")).distinct()
    segs = F.split("series_header", L.HEADER_SEP, -1)
    n = F.size(segs)
    ok = (n >= 3) & F.get(segs, 0).rlike("^[0-9]+$")
    inner = F.array_join(F.slice(segs, 2, F.greatest(n - 2, F.lit(0))), L.HEADER_SEP)
    return heads.select(
        "series_header",
        F.when(ok, F.get(segs, 0).try_cast("bigint")).alias("code"),
        F.when(ok, F.get(segs, 1)).alias("measure"),
        F.when(ok & (n >= 4), F.get(segs, n - 2)).alias("city"),
        F.when(ok, F.get(segs, n - 1)).alias("unit"),
        F.when(ok, slug_name(inner)).alias("column_name"),
    )


def file_digests(split: DataFrame) -> DataFrame:
    """Per file: line count and two independent order-aware digests of its lines (``DIGEST``)."""
    return split.groupBy("file_path").agg(
        F.count("*").alias("_n"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_d1"),
        F.bit_xor(F.hash("line_no", "line").cast("bigint")).alias("_d2"),
    )


def duplicate_files(split: DataFrame) -> DataFrame:
    """file_path and duplicate_of: the smallest other file with identical lines.

    Files with equal digests form a group; each file's candidate is the
    group's smallest path other than its own, found with two window minima
    (no pairs are formed). The candidate is then confirmed line by line.
    """
    d = file_digests(split)
    g = Window.partitionBy(*DIGEST)
    d = d.withColumn("_min1", F.min("file_path").over(g))
    d = d.withColumn("_min2", F.min(F.when(F.col("file_path") != F.col("_min1"), F.col("file_path"))).over(g))
    cand = d.select(
        "file_path",
        "_n",
        F.when(F.col("file_path") == F.col("_min1"), F.col("_min2")).otherwise(F.col("_min1")).alias("_cand"),
    ).where(F.col("_cand").isNotNull())
    mine = split.select("file_path", "line_no", "line")
    theirs = split.select(
        F.col("file_path").alias("_cand"), "line_no", F.col("line").alias("_other")
    )
    matched = (
        cand.join(mine, "file_path")
        .join(theirs, ["_cand", "line_no"])
        .where(F.col("line") == F.col("_other"))
        .groupBy("file_path", "_cand", "_n")
        .agg(F.count("*").alias("_same"))
    )
    return matched.where(F.col("_same") == F.col("_n")).select("file_path", F.col("_cand").alias("duplicate_of"))


def landing_file_check(lines: DataFrame) -> DataFrame:
    """One row of shape checks per landing file."""
    split = split_lines(lines)
    heads = split.where(F.col("line_no") == 1).select(
        "file_path",
        F.size("cells").alias("n_columns"),
        F.col("line").startswith("\ufeff").alias("has_bom"),
        (strip_outer_space(F.get("cells", 0)) == HEADER_FIRST).alias("header_ok"),
    )
    body = split.join(heads.select("file_path", "n_columns"), "file_path", "left")
    not_header = F.col("line_no") != 1
    non_empty = F.col("text") != ""
    last_cell = F.max_by(strip_outer_space(F.get("cells", 0)), F.when(non_empty, F.col("line_no")))
    facts = body.groupBy("file_path").agg(
        F.count("*").cast("int").alias("n_lines"),
        F.count(F.when(not_header & _valid_period(F.get("cells", 0)), True)).cast("int").alias("n_data_lines"),
        F.count(
            F.when(not_header & non_empty & (F.size("cells") != F.col("n_columns")), True)
        ).cast("int").alias("bad_lines"),
        F.count(F.when(~non_empty, True)).cast("int").alias("blank_lines"),
        F.coalesce(last_cell == FOOTER, F.lit(False)).alias("has_footer"),
        F.max(F.col("line").endswith("\r")).alias("has_crlf"),
    )
    out = facts.join(heads, "file_path", "left").join(duplicate_files(split), "file_path", "left")
    return out.select(
        "file_path", "n_lines", "n_columns", "n_data_lines", "bad_lines", "blank_lines",
        "has_footer", "has_bom", "has_crlf", "header_ok", "duplicate_of",
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be trusted, with the first reason each fails."""
    split = split_lines(lines)
    widths = split.where(F.col("line_no") == 1).select("file_path", F.size("cells").alias("_width"))
    cand = split.where(
        (F.col("line_no") != 1)
        & (F.col("text") != "")
        & ~F.coalesce(strip_outer_space(F.get("cells", 0)) == FOOTER, F.lit(False))
    ).join(widths, "file_path", "left")
    later = F.slice("cells", 2, 1 << 30)
    bad_number = F.exists(
        later,
        lambda c: ~(
            (strip_outer_space(c) == "") | (strip_outer_space(c) == "-") | strip_outer_space(c).rlike(LOCAL_NUMBER)
        ),
    )
    reason = (
        F.when(F.size("cells") != F.coalesce(F.col("_width"), F.lit(-1)), "cells")
        .when(~F.coalesce(_valid_period(F.get("cells", 0)), F.lit(False)), "period")
        .when(bad_number, "number")
    )
    return cand.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason"
    )


def header_drift_report(lines: DataFrame) -> DataFrame:
    """Basket files whose columns come in another order than their group's first file."""
    heads = split_lines(lines, BASKET_PREFIX).where(F.col("line_no") == 1).select(
        "file_path", "landed_at", F.slice("cells", 2, 1 << 30).alias("cols")
    )
    heads = heads.withColumn("_set", F.array_sort(F.array_distinct("cols")))
    refs = heads.groupBy("_set").agg(F.min(F.struct("landed_at", "file_path", "cols")).alias("_ref"))
    joined = heads.join(refs, "_set")
    return joined.where(F.col("cols") != F.col("_ref.cols")).select(
        "file_path", F.col("_ref.file_path").alias("reference_file"), F.size("cols").alias("n_columns")
    )


def series_labels(lines: DataFrame) -> DataFrame:
    """One row per basket series: cd_serie, state_id (from the path), nm_cidade.

    The label comes from the latest delivered file that lists the series.
    """
    raw = L.raw_basket(lines)
    heads = raw.select(
        L.series_code("series_header").alias("cd_serie"),
        L.series_city("series_header").alias("nm_cidade"),
        F.regexp_extract("file_path", r"uf=([0-9]+)", 1).try_cast("int").alias("state_id"),
        "landed_at",
        "file_path",
    ).where(F.col("cd_serie").isNotNull()).dropDuplicates(["cd_serie", "file_path"])
    latest = heads.groupBy("cd_serie").agg(F.max(F.struct("landed_at", "file_path", "state_id", "nm_cidade")).alias("_l"))
    return latest.select("cd_serie", F.col("_l.state_id").alias("state_id"), F.col("_l.nm_cidade").alias("nm_cidade"))


def city_label_match(lines: DataFrame, cities: DataFrame) -> DataFrame:
    """Link each basket series to the city of its state whose name it spells."""
    labels = series_labels(lines).withColumn("_norm", fold_name("nm_cidade"))
    named = cities.select("city_id", "state_id", fold_name("city_name").alias("_norm"))
    matches = labels.join(named, ["state_id", "_norm"], "left").groupBy("cd_serie", "state_id", "nm_cidade").agg(
        F.count("city_id").cast("int").alias("n_matches"), F.min("city_id").alias("_city")
    )
    return matches.select(
        "cd_serie", "state_id", "nm_cidade", "n_matches",
        F.when(F.col("n_matches") == 1, F.col("_city")).alias("city_id"),
    )


def linked_series(matches: DataFrame) -> DataFrame:
    """cd_serie to city_id for series that name exactly one city."""
    return matches.where(F.col("n_matches") == 1).select("cd_serie", "city_id")


def state_power_published(
    power: DataFrame, matches: DataFrame, cities: DataFrame, states: DataFrame
) -> DataFrame:
    """Mean published purchasing power per state and month."""
    linked = power.join(linked_series(matches), "cd_serie")
    located = lookup_join(linked, cities.select("city_id", "state_id"), ["city_id"])
    grouped = located.groupBy("state_id", "nu_ano", "nu_mes").agg(
        F.count("*").alias("n_series"),
        F.count("vl_poder_compra").alias("n_valued"),
        F.avg("vl_poder_compra").alias("avg_poder"),
    )
    named = lookup_join(grouped, states.select("state_id", "state_code"), ["state_id"])
    return named.select("state_id", "state_code", "nu_ano", "nu_mes", "n_series", "n_valued", "avg_poder")


def published_vs_collected(basket: DataFrame, matches: DataFrame, filled: DataFrame) -> DataFrame:
    """Published basket cost beside the cost from collected quotes, per month."""
    linked = basket.join(linked_series(matches), "cd_serie")
    joined = linked.join(filled, ["city_id", "nu_ano", "nu_mes"]).where(
        F.col("vl_cesta").isNotNull() & F.col("basket_filled").isNotNull()
    )
    diff = (F.try_divide("basket_filled", "vl_cesta") - 1) * 100
    return joined.select(
        "cd_serie", "city_id", "nu_ano", "nu_mes",
        F.col("vl_cesta").alias("published"), F.col("basket_filled").alias("collected"), diff.alias("diff_pct"),
    )


# ------------------------------------------------------------ entry points


def run_series_header_parse(spark: SparkSession, root: str) -> DataFrame:
    return series_header_parse(L.landing_lines(spark, root))


def run_landing_file_check(spark: SparkSession, root: str) -> DataFrame:
    return landing_file_check(L.landing_lines(spark, root))


def run_landing_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write bad lines to the quarantine zone; they still reach the raw tables."""
    from serieslake.lake import Lake

    lake = Lake.fresh(spark).create_zones()
    return lake.overwrite(bad_lines(L.landing_lines(spark, root)), "quarantine", "tb_linha_invalida").select(
        "file_path", "line_no", "line", "reason"
    )


def run_header_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return header_drift_report(L.landing_lines(spark, root))


def run_city_label_match(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return city_label_match(q.table("landing_lines"), q.table("cities"))


def run_state_power_published(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    lines = q.table("landing_lines")
    power = L.purchasing_power(L.trusted_wage(L.raw_wage(lines)), L.trusted_basket(L.raw_basket(lines)))
    return state_power_published(power, city_label_match(lines, q.table("cities")), q.table("cities"), q.table("states"))


def run_published_vs_collected_basket(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    lines = q.table("landing_lines")
    basket = L.trusted_basket(L.raw_basket(lines))
    return published_vs_collected(basket, city_label_match(lines, q.table("cities")), q.basket_fill())
