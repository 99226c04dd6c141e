"""Vector columns that operators can compare."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has a direction.

    Leaves out vectors that are null, empty or zero, or that hold null or
    non-finite components.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return df.where(vector.isNotNull()).where(finite & F.exists(vector, lambda x: x != 0))


def by_length(df: DataFrame, vector_col: str, at_least: int = 1) -> list[DataFrame]:
    """The rows of each vector length that ``at_least`` rows have; others can't be compared with them.

    A table holds vectors of one model, or of a few, so these are few parts.
    """
    size = F.size(vector_col)
    lengths = df.groupBy(size.alias("size")).count().where(F.col("count") >= at_least).collect()
    return [df.where(size == row["size"]) for row in sorted(lengths)]


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column of equal lengths, in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
