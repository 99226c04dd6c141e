"""Wide and long panels: unpivot value columns into rows, pivot them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.lake import quote_ident


def unpivot_panel(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str],
    name_col: str = "label",
    value_col: str = "value",
) -> DataFrame:
    """One row per id row and value column; NULL cells are kept.

    Names are quoted, so headers with dots, spaces or accents resolve.
    Columns that are neither id nor value are dropped.
    """
    if not values:
        raise ValueError("unpivot needs at least one value column")
    return df.unpivot(
        [F.col(quote_ident(c)) for c in ids],
        [F.col(quote_ident(c)) for c in values],
        name_col,
        value_col,
    )


def pivot_values(
    df: DataFrame,
    ids: Sequence[str],
    pivot_col: str,
    keys: Sequence,
    value_col: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per id tuple and one column per pivot key (NULL where absent).

    The keys are given, so Spark plans one aggregation with no extra pass
    to discover them. ``names`` renames the pivoted columns in key order.
    """
    wide = df.groupBy(*ids).pivot(pivot_col, list(keys)).agg(F.first(value_col))
    if names is not None:
        wide = wide.toDF(*ids, *names)
    return wide
