"""Filling gaps in monthly series from neighbouring known values.

All three fills use ``lag``/``lead`` with ``IGNORE NULLS`` over one window
per series, which Spark evaluates in a single pass after one shuffle on the
series key. A frame that runs to UNBOUNDED FOLLOWING would be recomputed per
row (quadratic), so it is never used. Parallelism is bounded by the number
of series; each series is one month sequence, so a task holds one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.lake import quote_ident


def _over(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    parts = ", ".join(quote_ident(c) for c in partition_by)
    order = ", ".join(quote_ident(c) for c in order_by)
    spec = f"ORDER BY {order}"
    return f"OVER (PARTITION BY {parts} {spec})" if parts else f"OVER ({spec})"


def previous_known(value: str, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    """Nearest non-NULL value strictly before the row, per series."""
    v = quote_ident(value)
    return F.expr(f"lag(CAST({v} AS DOUBLE)) IGNORE NULLS {_over(partition_by, order_by)}")


def next_known(value: str, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    """Nearest non-NULL value strictly after the row, per series."""
    v = quote_ident(value)
    return F.expr(f"lead(CAST({v} AS DOUBLE)) IGNORE NULLS {_over(partition_by, order_by)}")


def fill_forward(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str, out: str | None = None
) -> DataFrame:
    """Nearest non-NULL value at or before each row; NULL before the first."""
    v = F.col(value).cast("double")
    return df.withColumn(out or value, F.coalesce(v, previous_known(value, partition_by, order_by)))


def fill_backward(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str, out: str | None = None
) -> DataFrame:
    """Nearest non-NULL value at or after each row; NULL after the last."""
    v = F.col(value).cast("double")
    return df.withColumn(out or value, F.coalesce(v, next_known(value, partition_by, order_by)))


def fill_neighbour_mean(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str, out: str | None = None
) -> DataFrame:
    """Replace NULL by the mean of the nearest known values on each side.

    Every row of a gap gets the same midpoint (no interpolation); a gap at
    either end copies the one neighbour that exists; an all-NULL series
    stays NULL; absent months are not created. Values become double before
    adding, so large integers cannot overflow.
    """
    v = F.col(value).cast("double")
    p = previous_known(value, partition_by, order_by)
    n = next_known(value, partition_by, order_by)
    return df.withColumn(out or value, F.coalesce(v, (p + n) / 2, p, n))
