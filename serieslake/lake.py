"""A lake of zones (raw, trusted, refined, quarantine) over Spark's catalog.

Each zone is a catalog database with its own location; each table is a
Parquet table replaced whole on write. A ``Lake`` carries a name prefix so
several independent lakes can share one session.

``Lake.fresh`` makes a lake for one run. ``Lake.open`` opens a lasting one: it
keeps the schema of every table beside the data, so that an application whose
catalog has never seen the tables finds them under the same names.

A partition folder can't hold an empty text apart from NULL. Tables partitioned
by a text column therefore keep the column in their files, and take their
folders from a copy of it, ``<column>_folder``, in which an empty text is ``-``.
Queries by name read the column as it was written; a filter on the copy skips
folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.session import run_folder

ZONES = ("raw", "trusted", "refined", "quarantine")
# Where a lasting lake notes its tables: one folder per zone and table.
SCHEMA_FOLDER = "_schemas"
SCHEMA_COLUMNS = "columns string, keys array<string>, zone string, name string"
FOLDER = "_folder"
# Tasks that share the folders of a table with many small ones, per core.
WRITERS_PER_CORE = 4


def _literal(value) -> str:
    """A SQL literal for a partition value."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def quote_ident(name: str) -> str:
    """Backtick-quote an identifier that may hold dots, spaces or accents."""
    return "`" + name.replace("`", "``") + "`"


def _folder_names(columns: Sequence[str]) -> list[str]:
    """The copies of text columns that only name partition folders."""
    return [name for name in columns if name.endswith(FOLDER) and name.removesuffix(FOLDER) in columns]


def _folder_label(column: str):
    return F.when(F.col(column) == "", "-").otherwise(F.col(column)).alias(column + FOLDER)


class Lake:
    """Zones and tables under ``root``; database names start with ``prefix``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", lasting: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.lasting = lasting

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "") -> Lake:
        """The lasting lake under ``root``, with all tables earlier applications wrote."""
        lake = cls(spark, root, prefix, lasting=True).create_zones()
        try:
            stored = spark.read.schema(SCHEMA_COLUMNS).json(f"{lake.root}/{SCHEMA_FOLDER}").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return lake
        for table in stored:
            lake._register(table.zone, table.name, table.columns, table["keys"])
        return lake

    def _register(self, zone: str, table: str, columns: str, keys: Sequence[str]) -> None:
        """Make a stored table known to this session's catalog."""
        name, location = self.name(zone, table), self.location(zone, table)
        if self.exists(zone, table):
            if self._stored_at(zone, table).rstrip("/").endswith(location.split(":", 1)[-1]):
                return
            raise ValueError(f"{name} already names a table outside {self.root}; open the lake with another prefix")
        by = f"PARTITIONED BY ({', '.join(map(quote_ident, keys))})" if keys else ""
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {by} LOCATION '{location}'")
        if keys:
            self.spark.sql(f"MSCK REPAIR TABLE {name}")

    def _note_schema(self, df: DataFrame, zone: str, table: str, keys: Sequence[str]) -> None:
        columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in df.schema)
        note = self.spark.createDataFrame([(columns, list(keys), zone, table)], SCHEMA_COLUMNS).coalesce(1)
        note.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("zone", "name").json(
            f"{self.root}/{SCHEMA_FOLDER}"
        )

    def _stored_at(self, zone: str, table: str) -> str:
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(zone, table)}")
        return described.where("col_name = 'Location'").first().data_type

    @classmethod
    def fresh(cls, spark: SparkSession, kind: str = "lake") -> Lake:
        """A new lake in its own folder with its own database names."""
        return cls(spark, run_folder(spark, kind), prefix=f"sl{uuid.uuid4().hex[:8]}_")

    def database(self, zone: str) -> str:
        return f"{self.prefix}{zone}"

    def name(self, zone: str, table: str) -> str:
        return f"{quote_ident(self.database(zone))}.{quote_ident(table)}"

    def location(self, zone: str, table: str | None = None) -> str:
        return f"{self.root}/{zone}" + (f"/{table}" if table else "")

    def create_zones(self, zones: Sequence[str] = ZONES) -> Lake:
        """Declare each zone as a database with its own location."""
        for zone in zones:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_ident(self.database(zone))} "
                f"LOCATION '{self.location(zone)}'"
            )
        return self

    def exists(self, zone: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(zone)}.{table}")

    def table(self, zone: str, table: str) -> DataFrame:
        """A table's rows, without the columns that only name its folders."""
        stored = self.spark.table(self.name(zone, table))
        return stored.drop(*_folder_names(stored.columns))

    def _as_stored(self, df: DataFrame, zone: str, table: str) -> DataFrame:
        """Rows in the column order of an existing table, with its folder labels."""
        columns = self.spark.table(self.name(zone, table)).columns
        folders = _folder_names(columns)
        return df.select(*(_folder_label(c.removesuffix(FOLDER)) if c in folders else c for c in columns))

    def overwrite(
        self,
        df: DataFrame,
        zone: str,
        table: str,
        partition_by: Sequence[str] = (),
        small_folders: bool = False,
    ) -> DataFrame:
        """Replace a table whole (schema, rows and partitions) and read it back.

        A partitioned write is rebalanced on its partition keys first, so
        each partition folder gets few files while adaptive execution may
        still split a hot partition across tasks.

        Adaptive execution goes by bytes. With ``small_folders``, for many
        folders of a few rows each, it would leave all files to a few tasks;
        the folders are then dealt out evenly, by the first partition key, so
        that a task owns whole top folders and they are committed as such.
        """
        texts = [key for key in partition_by if dict(df.dtypes)[key] == "string"]
        partition_by = [key + FOLDER if key in texts else key for key in partition_by]
        df = df.select("*", *map(_folder_label, texts))
        if small_folders:
            writer_df = df.repartition(WRITERS_PER_CORE * self.spark.sparkContext.defaultParallelism, partition_by[0])
        else:
            writer_df = df.hint("rebalance", *partition_by) if partition_by else df
        writer = writer_df.write.format("parquet").mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.lasting:
            writer = writer.option("path", self.location(zone, table))
        writer.saveAsTable(self.name(zone, table))
        if self.lasting:
            self._note_schema(self.spark.table(self.name(zone, table)), zone, table, partition_by)
        return self.table(zone, table)

    def overwrite_partitions(self, df: DataFrame, zone: str, table: str) -> None:
        """Replace only the partitions that ``df`` holds rows for.

        The rows are written to the table's folder with dynamic partition
        overwrite, then the catalog re-reads the folder's partitions; other
        partitions stay untouched. ``df`` must not read the partitions it
        replaces; callers checkpoint it first.
        """
        cols = self.spark.catalog.listColumns(f"{self.database(zone)}.{table}")
        keys = [c.name for c in cols if c.isPartition]
        location = self._stored_at(zone, table)
        df = self._as_stored(df, zone, table)
        df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(*keys).parquet(location)
        self._register_partitions(zone, table, df, keys)
        self.spark.sql(f"REFRESH TABLE {self.name(zone, table)}")

    def _register_partitions(self, zone: str, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Add the partitions ``df`` wrote to the catalog.

        Only the touched partitions are added (their number is bounded by
        what one write touched), so the table's other partition folders are
        never listed. A NULL or empty value, which Spark stores under a
        default folder name, falls back to a full repair.
        """
        touched = df.select(*keys).distinct().collect()
        if any(v is None or v == "" for row in touched for v in row):
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(zone, table)} SYNC PARTITIONS")
            return
        specs = " ".join(
            "PARTITION (" + ", ".join(f"{quote_ident(k)} = {_literal(row[k])}" for k in keys) + ")"
            for row in touched
        )
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name(zone, table)} ADD IF NOT EXISTS {specs}")

    def append(self, df: DataFrame, zone: str, table: str) -> None:
        """Append rows to an existing table, matching its column order."""
        self._as_stored(df, zone, table).write.mode("append").insertInto(self.name(zone, table))
        # New files in an existing partition are not seen through cached listings.
        self.spark.sql(f"REFRESH TABLE {self.name(zone, table)}")

    def create_empty(self, df: DataFrame, zone: str, table: str, partition_by: Sequence[str] = ()) -> None:
        """Create a table with ``df``'s schema and no rows, unless it exists."""
        if not self.exists(zone, table):
            self.overwrite(df.limit(0), zone, table, partition_by)

    def rename(self, zone: str, old: str, new: str) -> DataFrame:
        """Rename a table within its zone; partitions are re-registered."""
        self.spark.sql(f"ALTER TABLE {self.name(zone, old)} RENAME TO {self.name(zone, new)}")
        renamed = self.name(zone, new)
        if self._partitioned(zone, new):
            # The in-memory catalog forgets partition entries on rename.
            self.spark.sql(f"MSCK REPAIR TABLE {renamed} SYNC PARTITIONS")
        return self.table(zone, new)

    def drop(self, zone: str, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(zone, table)}")

    def _partitioned(self, zone: str, table: str) -> bool:
        cols = self.spark.catalog.listColumns(f"{self.database(zone)}.{table}")
        return any(c.isPartition for c in cols)

    def sql(self, text: str, **args) -> DataFrame:
        """Run SQL; ``{raw}``, ``{trusted}``... in the text name the zones."""
        zones = {z: quote_ident(self.database(z)) for z in ZONES}
        return self.spark.sql(text.format(**zones), args=args or None)
