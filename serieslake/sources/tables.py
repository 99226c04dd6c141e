"""Reading the input tables of a data set folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Declared column types of the price quotes, for streams and text files.
PRICE_QUOTES_SCHEMA = StructType(
    [
        StructField("quote_id", LongType()),
        StructField("city_id", LongType()),
        StructField("outlet_id", LongType()),
        StructField("item_code", IntegerType()),
        StructField("period", StringType()),
        StructField("price", StringType()),
        StructField("collected_at", TimestampType()),
        StructField("entered_at", TimestampType()),
        StructField("note", StringType()),
    ]
)

# Declared column types of the landing lines.
LANDING_LINES_SCHEMA = StructType(
    [
        StructField("file_path", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
