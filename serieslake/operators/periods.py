"""Operators on (year, month) keyed tables: key hygiene, cutoffs, joins, order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is NULL; rows with a NULL measure stay."""
    return df.dropna(how="any", subset=list(keys))


def period_cutoff(
    df: DataFrame, from_year: int, from_month: int, year: str = "nu_ano", month: str = "nu_mes"
) -> DataFrame:
    """Keep rows from (from_year, from_month) on, inclusive.

    A row whose year or month is NULL is dropped.
    """
    y, m = F.col(year), F.col(month)
    keep = (y > from_year) | ((y == from_year) & (m >= from_month))
    return df.where(y.isNotNull() & m.isNotNull() & keep)


def period_sort(df: DataFrame, year: str = "nu_ano", month: str = "nu_mes", *tiebreak: str) -> DataFrame:
    """Global ascending sort by year, month, then the tie-break columns."""
    return df.orderBy(year, month, *tiebreak)


def period_join(
    series: DataFrame, panel: DataFrame, keys: Sequence[str] = ("nu_ano", "nu_mes")
) -> DataFrame:
    """Inner equi-join of a series to a panel; keys appear once, first."""
    return series.join(panel, list(keys), "inner")
