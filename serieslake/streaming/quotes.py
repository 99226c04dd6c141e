"""Streaming jobs over price quotes as they are entered.

ingest      raw quotes table, each quote_id once
upsert      current-quotes table, latest entry per outlet-item-month wins;
            invalid quotes go to quarantine
averages    city-item-month prices recomputed for every touched cell
alerts      one alert per valid quote entered 30 or more days late
daily       per-city daily entry counts, resubmissions counted once, final once
            the lateness bound passes

Tables are partitioned so a batch touches few partitions: raw quotes,
quarantine and alerts by entry month (a resubmission has the same
entered_at as its original, so duplicates are found in the same
partition), current quotes and averages by year and group of cities. A batch
rewrites only the years and groups of its own quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.periods import utc_date, utc_month_start
from serieslake.lake import Lake
from serieslake.plans.quotes import (
    CELL_KEY,
    CLEAN_COLUMNS,
    CURRENT,
    CURRENT_PARTS,
    by_city_group,
    city_item_month_price,
    for_parts,
    merge_current,
    touched_parts,
    typed_quotes,
)
from serieslake.sources.tables import PRICE_QUOTES_SCHEMA, read_table
from serieslake.streaming.common import run_available, table_stream

RAW_QUOTES = ("raw", "tb_cotacao_stream")
QUARANTINE = ("quarantine", "tb_cotacao_invalida_stream")
AVERAGES = ("refined", "tb_preco_cidade_item_mes")
ALERTS = ("refined", "tb_alerta_atraso")
DAILY = ("refined", "tb_cotacao_diaria")

QUOTE_COLUMNS = [f.name for f in PRICE_QUOTES_SCHEMA.fields]
LATE_SECONDS = 30 * 86_400
ALERT_COLUMNS = ["quote_id", "city_id", "item_code", "nu_ano", "nu_mes", "lag_days"]


def _append_new(
    lake: Lake, rows: DataFrame, table: tuple[str, str], key: list[str], part: str, order: str = "entered_at"
) -> None:
    """Append rows whose key is not yet in the table.

    Copies of a row share its ``order`` value, so only stored rows in the
    batch's partitions and within the batch's ``order`` range can match.
    Rows are written in ranges of ``order``: a batch of one month spreads over
    many tasks, and Parquet min/max statistics let that range filter skip most
    of a partition.
    """
    rows = rows.dropDuplicates(key).checkpoint(eager=True)
    lake.create_empty(rows, *table, partition_by=[part])
    span = rows.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    if span.lo is None:
        return
    parts = rows.select(part).distinct()
    stored = lake.table(*table).where(F.col(order).between(span.lo, span.hi))
    seen = stored.join(parts, part, "left_semi").select(*key)
    fresh = rows.join(seen, key, "left_anti").repartitionByRange(part, order).sortWithinPartitions(part, order)
    lake.append(fresh, *table)


def _entry_month(df: DataFrame) -> DataFrame:
    return df.withColumn("entry_month", utc_month_start("entered_at"))


def ingest_batch(lake: Lake, batch: DataFrame) -> None:
    """Append each new quote_id once to the raw quotes table."""
    _append_new(lake, _entry_month(batch), RAW_QUOTES, ["quote_id"], "entry_month")


def upsert_batch(lake: Lake, items: DataFrame, batch: DataFrame) -> DataFrame:
    """Quarantine invalid quotes and merge valid ones; return touched cells."""
    typed = typed_quotes(batch, items).checkpoint(eager=True)
    invalid = typed.where(F.col("reason").isNotNull()).select(*QUOTE_COLUMNS, "reason")
    _append_new(lake, _entry_month(invalid), QUARANTINE, ["quote_id"], "entry_month")
    valid = typed.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    return merge_current(lake, valid)


def refresh_averages(lake: Lake, cells: DataFrame) -> None:
    """Recompute the prices of the touched cells (``CELL_KEY`` and group) only."""
    parts = touched_parts(cells)
    current = lake.table(*CURRENT).join(parts, CURRENT_PARTS, "left_semi").join(cells.select(*CELL_KEY), CELL_KEY, "left_semi")
    fresh = city_item_month_price(current)
    lake.create_empty(by_city_group(lake, fresh), *AVERAGES, partition_by=CURRENT_PARTS)
    kept = lake.table(*AVERAGES).join(parts, CURRENT_PARTS, "left_semi").join(cells.select(*CELL_KEY), CELL_KEY, "left_anti")
    prices = kept.select(fresh.columns).unionByName(fresh)
    lake.overwrite_partitions(for_parts(lake, prices), *AVERAGES)


def alert_batch(lake: Lake, items: DataFrame, batch: DataFrame) -> None:
    """Raise one alert per valid quote entered 30 or more days after collection."""
    typed = typed_quotes(batch, items).where(F.col("reason").isNull())
    lag = F.unix_micros("entered_at") - F.unix_micros("collected_at")
    late = typed.where(lag >= F.lit(LATE_SECONDS * 1_000_000)).select(
        "quote_id", "city_id", "item_code", "nu_ano", "nu_mes",
        F.floor(lag / F.lit(86_400_000_000)).cast("bigint").alias("lag_days"),
        "entered_at",
        utc_month_start("entered_at").alias("entry_month"),
    )
    _append_new(lake, late, ALERTS, ["quote_id"], "entry_month")


def daily_counts(stream: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Quotes entered per city and UTC day; a day is final once the
    watermark (latest entered_at minus ``lateness``) passes its end.

    A quote that is submitted again counts once: copies have the same entry
    time, so one that comes after the watermark is late for its day as well.
    """
    counted = (
        stream.withWatermark("entered_at", lateness)
        .dropDuplicatesWithinWatermark(["quote_id"])
        .groupBy(F.window("entered_at", "1 day"), "city_id")
        .agg(F.count("*").alias("n_quotes"))
    )
    return counted.select(utc_date("window.start").alias("entry_day"), "city_id", "n_quotes")


# ------------------------------------------------------------ entry points


def _quotes(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, root, "price_quotes", PRICE_QUOTES_SCHEMA, max_files)


def _stream_dir(lake: Lake, name: str) -> str:
    return f"{lake.root}/_streams/{name}"


def stream_ingest(spark: SparkSession, source: DataFrame, lake: Lake) -> DataFrame:
    lake.create_zones()
    run_available(source, lambda b, _i: ingest_batch(lake, b), _stream_dir(lake, "ingest"), f"{lake.prefix}quote_ingest")
    return lake.table(*RAW_QUOTES).select(*QUOTE_COLUMNS)


def stream_upsert(spark: SparkSession, source: DataFrame, items: DataFrame, lake: Lake, averages: bool = False) -> None:
    lake.create_zones()

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        cells = upsert_batch(lake, items, batch)
        if averages:
            refresh_averages(lake, cells)

    run_available(source, on_batch, _stream_dir(lake, "upsert"), f"{lake.prefix}quote_upsert")


def stream_alerts(spark: SparkSession, source: DataFrame, items: DataFrame, lake: Lake) -> DataFrame:
    lake.create_zones()
    run_available(source, lambda b, _i: alert_batch(lake, items, b), _stream_dir(lake, "alerts"), f"{lake.prefix}quote_alerts")
    return lake.table(*ALERTS).select(*ALERT_COLUMNS)


def stream_daily_counts(spark: SparkSession, source: DataFrame, lake: Lake) -> DataFrame:
    lake.create_zones()
    out = lake.location(*DAILY)
    query = (
        daily_counts(source).writeStream.format("parquet").outputMode("append")
        .option("path", out).option("checkpointLocation", _stream_dir(lake, "daily"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema("entry_day date, city_id bigint, n_quotes bigint").parquet(out)


def run_quote_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return stream_ingest(spark, _quotes(spark, root), Lake.fresh(spark, "stream"))


def run_quote_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.fresh(spark, "stream")
    stream_upsert(spark, _quotes(spark, root), read_table(spark, root, "basket_items"), lake)
    return lake.table(*CURRENT).select(*CLEAN_COLUMNS)


def run_quote_stream_city_item_month(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.fresh(spark, "stream")
    stream_upsert(spark, _quotes(spark, root), read_table(spark, root, "basket_items"), lake, averages=True)
    return lake.table(*AVERAGES).select(
        "city_id", "item_code", "nu_ano", "nu_mes", "n_quotes", "avg_price", "min_price", "max_price"
    )


def run_late_quote_alerts(spark: SparkSession, root: str) -> DataFrame:
    return stream_alerts(spark, _quotes(spark, root), read_table(spark, root, "basket_items"), Lake.fresh(spark, "stream"))


def run_quote_stream_watermark_counts(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_counts(spark, _quotes(spark, root), Lake.fresh(spark, "stream"))
