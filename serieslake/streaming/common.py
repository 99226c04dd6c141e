"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, pattern: str = "*", max_files: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """The files of ``<root>/<name>.parquet`` as a stream, be it one file or a folder of part files."""
    # As a pattern, the path names the table's files in both cases.
    return file_stream(spark, f"{root.rstrip('/')}/{name}.parque[t]", schema, max_files=max_files)


def run_available(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``; rerunning resumes after the last
    committed batch.
    """
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
