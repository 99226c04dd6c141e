"""Keep one row per key: the latest by an ordering, as an aggregation.

``max(struct(order..., payload...))`` is an ordinary hash aggregate, so
Spark combines rows map-side before the shuffle: a hot key costs one
partial row per input partition, not all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    earliest: bool = False,
) -> DataFrame:
    """Per key, the row with the greatest (or least) ``order`` tuple.

    Ties beyond ``order`` are broken by the remaining columns, so the result
    is deterministic. Output keeps the input's column order.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    pick = F.min(packed) if earliest else F.max(packed)
    picked = df.groupBy(*keys).agg(pick.alias("_pick"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_pick.{c}").alias(c) for c in df.columns]
    )


def first_and_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    first: str = "first_value",
    last: str = "last_value",
) -> DataFrame:
    """Per key, ``value`` at the least and at the greatest ``order`` tuple."""
    lo = F.min(F.struct(*[F.col(c) for c in order], F.col(value).alias("v")))
    hi = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("v")))
    return df.groupBy(*keys).agg(lo.alias("_lo"), hi.alias("_hi")).select(
        *keys, F.col("_lo.v").alias(first), F.col("_hi.v").alias(last)
    )
