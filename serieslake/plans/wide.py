"""Transforms for wide export tables as Spark's CSV reader returns them.

``series_from_wide`` types a one-series export (``Data`` plus one coded
column); ``panel_from_wide`` turns a wide city panel into the long, gap
filled basket panel. They chain with ``DataFrame.transform`` and give the
same rows as the line-based jobs for a single export file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.numbers import parse_locale_number
from serieslake.functions.periods import period_month, period_year
from serieslake.functions.text import strip_prefix
from serieslake.lake import quote_ident
from serieslake.operators.gaps import fill_neighbour_mean
from serieslake.operators.headers import header_entity, header_measure, header_slugify, value_columns
from serieslake.operators.periods import drop_null_keys, period_cutoff
from serieslake.operators.reshape import unpivot_panel
from serieslake.plans.landing_jobs import WAGE_CUTOFF

MARKER = "UF_"


def series_from_wide(df: DataFrame, value: str = "vl_salario", cutoff: tuple[int, int] | None = WAGE_CUTOFF) -> DataFrame:
    """Typed monthly series: ``value``, nu_mes, nu_ano; footer and junk months dropped."""
    named = df.transform(header_measure).transform(header_slugify)
    measure = [c for c in named.columns if c != "data"]
    if len(measure) != 1:
        raise ValueError(f"expected one series column besides data, got {measure}")
    typed = named.select(
        parse_locale_number(F.col(quote_ident(measure[0]))).alias(value),
        period_month("data").alias("nu_mes"),
        period_year("data").alias("nu_ano"),
    )
    typed = drop_null_keys(typed, ["nu_mes", "nu_ano"])
    return period_cutoff(typed, *cutoff) if cutoff else typed


def panel_from_wide(df: DataFrame, value: str = "vl_cesta", city: str = "nm_cidade") -> DataFrame:
    """Long city panel: nu_mes, nu_ano, city, value; gaps filled per city."""
    named = df.transform(header_entity, MARKER)
    first = named.columns[0]
    keyed = named.withColumns({"nu_mes": period_month(F.col(quote_ident(first))), "nu_ano": period_year(F.col(quote_ident(first)))})
    keyed = drop_null_keys(keyed, ["nu_mes", "nu_ano"])
    long = unpivot_panel(keyed, ["nu_mes", "nu_ano"], value_columns(keyed, MARKER), "_label", "_cell")
    typed = long.select(
        "nu_mes", "nu_ano", strip_prefix("_label", MARKER).alias(city), parse_locale_number("_cell").alias("_v")
    )
    filled = fill_neighbour_mean(typed, [city], ["nu_ano", "nu_mes"], "_v", out=value)
    return filled.select("nu_mes", "nu_ano", city, value)
