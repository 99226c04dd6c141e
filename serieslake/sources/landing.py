"""Landing files held as lines: one row per (file_path, line_no).

The export dialect is UTF-8 text, ``;`` separated, with no quoting. A file
is the lines of one path ordered by ``line_no``; line 1 is the header. These
helpers turn lines into cells without ever gathering a whole file into one
row, so any number of files of any length splits across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEP = ";"
WAGE_PREFIX = "landing/salario-base/"
BASKET_PREFIX = "landing/cesta-essencial/"


def clean_text(line: Column, line_no: Column) -> Column:
    """Line text without a trailing CR, and without a byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def split_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Add ``text`` (cleaned line) and ``cells`` (text split on ``;``).

    Keeps every input column. With ``prefix``, only files under it are kept;
    the filter reaches the Parquet scan.
    """
    if prefix is not None:
        lines = lines.where(F.col("file_path").startswith(prefix))
    text = clean_text(F.col("line"), F.col("line_no"))
    return lines.withColumn("text", text).withColumn("cells", F.split("text", SEP, -1))


def file_headers(split: DataFrame) -> DataFrame:
    """One row per file: ``file_path`` and ``header_cells`` (cells of line 1)."""
    return split.where(F.col("line_no") == 1).select(
        "file_path", F.col("cells").alias("header_cells")
    )


def body_lines(split: DataFrame) -> DataFrame:
    """Lines other than the header and other than empty lines."""
    return split.where((F.col("line_no") != 1) & (F.col("text") != ""))


def landing_cells(lines: DataFrame, prefix: str) -> DataFrame:
    """Body lines of every file under ``prefix``, each joined to its file's header.

    Columns: file_path, line_no, landed_at, cells, header_cells. The join
    is on ``file_path`` only; Spark may turn it into a broadcast at run time
    when the header side proves small.
    """
    split = split_lines(lines, prefix)
    heads = file_headers(split)
    return body_lines(split).select("file_path", "line_no", "landed_at", "cells").join(
        heads, "file_path"
    )
