"""Ranks within groups without sorting a whole group in one task.

``rank`` (1 + rows with a strictly greater value; ties share a rank) only
depends on how many rows hold each value. Rows are first counted per
(group, value) with a map-side combined aggregation; the window that
accumulates those counts then sees one row per distinct value, and the
ranks are joined back to the rows on (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(
    df: DataFrame, group: Sequence[str], value: str, rank_col: str = "rank", size_col: str = "group_size"
) -> DataFrame:
    """Add the descending rank of ``value`` within ``group`` and the group's size.

    Rows with a NULL value get NULL rank.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count("*").alias("_c"))
    ordered = Window.partitionBy(*group).orderBy(F.desc(value))
    counts = counts.withColumns(
        {
            rank_col: (F.coalesce(F.sum("_c").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1),
            size_col: F.sum("_c").over(Window.partitionBy(*group)),
        }
    ).drop("_c")
    return df.join(counts, [*group, value], "left")
