"""From landing text to the raw, trusted and refined lake tables.

raw      one row per landing line (wage) or per line and series (basket),
         all text, matched to each file's own header by position
trusted  typed monthly series; the latest delivered file wins per month;
         the basket panel has its gaps filled per series
refined  purchasing power: baskets one month's wage buys, per series

Every table is replaced whole on write, so a rerun gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.numbers import parse_locale_number, round_half_even, safe_ratio
from serieslake.functions.periods import month_end, period_month, period_year
from serieslake.lake import Lake
from serieslake.operators.gaps import fill_neighbour_mean
from serieslake.operators.joins import lookup_join
from serieslake.operators.latest import latest_per_key
from serieslake.operators.periods import drop_null_keys, period_cutoff
from serieslake.session import lasting_root
from serieslake.sources.delimited import lines_from_files
from serieslake.sources.landing import BASKET_PREFIX, WAGE_PREFIX, landing_cells
from serieslake.sources.tables import read_table

# The wage series is comparable only from the currency change of 07/1994 on.
WAGE_CUTOFF = (1994, 7)
# Segments of a packed header, "<code> - <measure> - <city> - <unit>".
HEADER_SEP = " - "

RAW_WAGE = ("raw", "tb_salario")
RAW_BASKET = ("raw", "tb_cesta")
TRUSTED_WAGE = ("trusted", "tb_salario")
TRUSTED_BASKET = ("trusted", "tb_cesta")
REFINED_POWER = ("refined", "tb_poder_compra")

RAW_WAGE_COLUMNS = ["file_path", "line_no", "data", "value", "header", "landed_at"]
RAW_BASKET_COLUMNS = ["file_path", "line_no", "data", "series_header", "cell", "landed_at"]
WAGE_COLUMNS = ["vl_salario", "nu_mes", "nu_ano"]
BASKET_COLUMNS = ["nu_mes", "nu_ano", "cd_serie", "nm_cidade", "vl_cesta"]
POWER_COLUMNS = [
    "nu_ano", "nu_mes", "vl_salario", "cd_serie", "nm_cidade", "vl_cesta", "dt_data", "vl_poder_compra",
]


def _blank_to_null(c):
    return F.when(c != "", c)


# ---------------------------------------------------------------- raw zone


def raw_wage(lines: DataFrame) -> DataFrame:
    """Wage landing lines as text rows: period cell, value cell, file header.

    Header and blank lines give no row; the footer stays as a row.
    """
    cells = landing_cells(lines, WAGE_PREFIX)
    return cells.select(
        "file_path",
        "line_no",
        F.get("cells", 0).alias("data"),
        _blank_to_null(F.get("cells", 1)).alias("value"),
        F.get("header_cells", 1).alias("header"),
        "landed_at",
    )


def raw_basket(lines: DataFrame) -> DataFrame:
    """Basket landing lines as text rows, one per line and header column.

    Cells are matched to the file's own header by position, so files that
    order their columns differently land correctly.
    """
    cells = landing_cells(lines, BASKET_PREFIX)
    exploded = cells.select(
        "file_path",
        "line_no",
        "landed_at",
        "cells",
        F.posexplode("header_cells").alias("pos", "series_header"),
    ).where(F.col("pos") >= 1)
    return exploded.select(
        "file_path",
        "line_no",
        F.get("cells", 0).alias("data"),
        "series_header",
        _blank_to_null(F.get("cells", F.col("pos"))).alias("cell"),
        "landed_at",
    )


# ----------------------------------------------------------- trusted zone


def series_code(header):
    """Integer series code of a packed header with at least four segments."""
    segs = F.split(header, HEADER_SEP, -1)
    first = F.get(segs, 0)
    ok = (F.size(segs) >= 4) & first.rlike("^[0-9]+$")
    return F.when(ok, first.try_cast("bigint"))


def series_city(header):
    """Second-to-last segment of a packed header, kept exactly."""
    segs = F.split(header, HEADER_SEP, -1)
    return F.when(F.size(segs) >= 4, F.get(segs, F.size(segs) - 2))


def trusted_wage(raw: DataFrame, cutoff: tuple[int, int] = WAGE_CUTOFF) -> DataFrame:
    """One typed wage value per month from the cutoff on; latest file wins.

    A NULL value stays NULL; nothing is filled.
    """
    typed = raw.select(
        parse_locale_number("value").alias("vl_salario"),
        period_month("data").alias("nu_mes"),
        period_year("data").alias("nu_ano"),
        "landed_at",
        "file_path",
    )
    kept = period_cutoff(drop_null_keys(typed, ["nu_mes", "nu_ano"]), *cutoff)
    latest = latest_per_key(kept, ["nu_ano", "nu_mes"], ["landed_at", "file_path"])
    return latest.select(*WAGE_COLUMNS)


def typed_basket_cells(raw: DataFrame) -> DataFrame:
    """Every parsed basket cell with its file: cd_serie, nm_cidade, nu_mes,
    nu_ano, vl_raw, landed_at, file_path. Rows without a series code or a
    month are dropped (this removes the footer)."""
    typed = raw.select(
        series_code("series_header").alias("cd_serie"),
        series_city("series_header").alias("nm_cidade"),
        period_month("data").alias("nu_mes"),
        period_year("data").alias("nu_ano"),
        parse_locale_number("cell").alias("vl_raw"),
        "landed_at",
        "file_path",
    )
    return drop_null_keys(typed, ["cd_serie", "nu_mes", "nu_ano"])


def basket_panel(raw: DataFrame) -> DataFrame:
    """Typed basket cells, one per (series, month), latest file winning; unfilled.

    Columns: cd_serie, nm_cidade, nu_ano, nu_mes, vl_raw.
    """
    kept = typed_basket_cells(raw)
    latest = latest_per_key(kept, ["cd_serie", "nu_ano", "nu_mes"], ["landed_at", "file_path"])
    return latest.select("cd_serie", "nm_cidade", "nu_ano", "nu_mes", "vl_raw")


def trusted_basket(raw: DataFrame) -> DataFrame:
    """Long basket panel with gaps filled from the nearest known months."""
    filled = fill_neighbour_mean(
        basket_panel(raw), ["cd_serie"], ["nu_ano", "nu_mes"], "vl_raw", out="vl_cesta"
    )
    return filled.select(*BASKET_COLUMNS)


# ----------------------------------------------------------- refined zone


def purchasing_power(wage: DataFrame, basket: DataFrame) -> DataFrame:
    """Baskets one month's wage buys, per basket row whose month has a wage.

    The wage side has one row per month, so it is a lookup table.
    """
    joined = lookup_join(
        basket.select("nu_ano", "nu_mes", "cd_serie", "nm_cidade", "vl_cesta"),
        F.broadcast(wage.select("nu_ano", "nu_mes", "vl_salario")),
        ["nu_ano", "nu_mes"],
    )
    return joined.select(
        "nu_ano",
        "nu_mes",
        "vl_salario",
        "cd_serie",
        "nm_cidade",
        "vl_cesta",
        month_end("nu_ano", "nu_mes").alias("dt_data"),
        round_half_even(safe_ratio("vl_salario", "vl_cesta"), 2).alias("vl_poder_compra"),
    )


# ---------------------------------------------------------------- writers


# Each step reads landing lines or stored tables and replaces one stored table
# whole. Tables are (zone, name); other names give the same rows.


def write_raw_wage(lake: Lake, raw: DataFrame, target: tuple[str, str] = RAW_WAGE) -> DataFrame:
    return lake.overwrite(raw, *target).select(*RAW_WAGE_COLUMNS)


def write_raw_basket(lake: Lake, raw: DataFrame, target: tuple[str, str] = RAW_BASKET) -> DataFrame:
    return lake.overwrite(raw, *target).select(*RAW_BASKET_COLUMNS)


def write_trusted_wage(lake: Lake, wage: DataFrame, target: tuple[str, str] = TRUSTED_WAGE) -> DataFrame:
    return lake.overwrite(wage, *target, partition_by=["nu_ano"]).select(*WAGE_COLUMNS)


def write_trusted_basket(lake: Lake, basket: DataFrame, target: tuple[str, str] = TRUSTED_BASKET) -> DataFrame:
    return lake.overwrite(basket, *target, partition_by=["nm_cidade", "nu_ano"], small_folders=True).select(*BASKET_COLUMNS)


def write_purchasing_power(lake: Lake, power: DataFrame, target: tuple[str, str] = REFINED_POWER) -> DataFrame:
    return lake.overwrite(power, *target, partition_by=["nm_cidade", "nu_ano"], small_folders=True).select(*POWER_COLUMNS)


def rebuild_trusted_wage(lake: Lake, source: tuple[str, str] = RAW_WAGE, target: tuple[str, str] = TRUSTED_WAGE) -> DataFrame:
    return write_trusted_wage(lake, trusted_wage(lake.table(*source)), target)


def rebuild_trusted_basket(lake: Lake, source: tuple[str, str] = RAW_BASKET, target: tuple[str, str] = TRUSTED_BASKET) -> DataFrame:
    return write_trusted_basket(lake, trusted_basket(lake.table(*source)), target)


def rebuild_purchasing_power(
    lake: Lake, wage: tuple[str, str] = TRUSTED_WAGE, basket: tuple[str, str] = TRUSTED_BASKET, target: tuple[str, str] = REFINED_POWER
) -> DataFrame:
    return write_purchasing_power(lake, purchasing_power(lake.table(*wage), lake.table(*basket)), target)


def refresh(lake: Lake, lines: DataFrame) -> DataFrame:
    """Rebuild all five tables from landing lines, in dependency order.

    Each stage reads the table the previous stage wrote, so the trusted and
    refined tables are exactly what a reader of the lake sees.
    """
    lake.create_zones()
    write_raw_wage(lake, raw_wage(lines))
    write_raw_basket(lake, raw_basket(lines))
    rebuild_trusted_wage(lake)
    rebuild_trusted_basket(lake)
    return rebuild_purchasing_power(lake)


# ------------------------------------------------------------ entry points


def landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def run_raw_wage_landing(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.fresh(spark).create_zones()
    return write_raw_wage(lake, raw_wage(landing_lines(spark, root)))


def run_raw_basket_landing(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.fresh(spark).create_zones()
    return write_raw_basket(lake, raw_basket(landing_lines(spark, root)))


def run_trusted_wage(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.fresh(spark).create_zones()
    return write_trusted_wage(lake, trusted_wage(raw_wage(landing_lines(spark, root))))


def run_trusted_basket(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.fresh(spark).create_zones()
    return write_trusted_basket(lake, trusted_basket(raw_basket(landing_lines(spark, root))))


def run_purchasing_power(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.fresh(spark).create_zones()
    lines = landing_lines(spark, root)
    power = purchasing_power(trusted_wage(raw_wage(lines)), trusted_basket(raw_basket(lines)))
    return write_purchasing_power(lake, power)


def run_lake_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the lake from the landing lines; return the refined rows.

    The tables keep their names in every run: ``refined.tb_poder_compra`` and so on.
    """
    return refresh(Lake.open(spark, lasting_root(spark)), landing_lines(spark, root))


def refresh_from_folder(lake: Lake, folder: str) -> DataFrame:
    """Rebuild the lake from the export files below ``folder``, and from nothing else."""
    return refresh(lake, lines_from_files(lake.spark, folder, relative_to=folder))
