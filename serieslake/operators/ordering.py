"""Global order positions without a single-task window.

A window with no partition key sends every row to one task. Instead the
rows are range-partitioned and sorted, each partition numbers its own
rows, and a table of per-partition counts (one row per partition, so its
size is bounded by the partition count) turns local numbers into global
positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(
    df: DataFrame, order: Sequence[str | Column], out: str = "pos", partitions: int | None = None
) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be unique).

    The sorted rows are checkpointed to the cluster's checkpoint folder, so
    counting and numbering read the same partitions even if a task is rerun.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    local = ranged.withColumns(
        {"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    ).checkpoint(eager=True)
    local = local.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = local.groupBy("_pid").agg(F.count("*").alias("_c"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(w), F.lit(0))).select("_pid", "_off")
    placed = local.join(F.broadcast(offsets), "_pid")
    return placed.withColumn(out, F.col("_off") + F.col("_local") + 1).drop("_pid", "_mid", "_local", "_off")
