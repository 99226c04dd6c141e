"""Streams and incremental refresh: any batching and any restart end in the
batch result."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

from pyspark.sql import functions as F

from serieslake.lake import Lake
from serieslake.operators.groups import group_number
from serieslake.plans import quotes_sql as S
from serieslake.plans.quotes import CITY_GROUPS, CURRENT, merge_current, typed_quotes
from serieslake.sources.tables import PRICE_QUOTES_SCHEMA, read_table
from serieslake.streaming import quotes as SQ
from serieslake.streaming.common import file_stream
from tests.compare import assert_same_rows


def _staged(spark, df, order: str, parts: int, folder: Path) -> list[Path]:
    """Split a table into ``parts`` files in ``order`` (arrival order)."""
    out = folder / "all"
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(str(out))
    return sorted(out.glob("part-*.parquet"))


def _arrive(files: list[Path], inbox: Path) -> None:
    inbox.mkdir(exist_ok=True)
    for f in files:
        shutil.copy(f, inbox / f.name)


def test_quote_streams_survive_restart(spark, small_dir, tmp_path):
    quotes = read_table(spark, small_dir, "price_quotes")
    items = read_table(spark, small_dir, "basket_items")
    files = _staged(spark, quotes, "entered_at", 4, tmp_path)
    inbox = tmp_path / "inbox"
    lake = Lake(spark, str(tmp_path / "lake"), "st_")

    def run_all():
        src = file_stream(spark, str(inbox), PRICE_QUOTES_SCHEMA, "*.parquet", max_files=1)
        SQ.stream_ingest(spark, src, lake)
        src = file_stream(spark, str(inbox), PRICE_QUOTES_SCHEMA, "*.parquet", max_files=1)
        SQ.stream_upsert(spark, src, items, lake, averages=True)
        src = file_stream(spark, str(inbox), PRICE_QUOTES_SCHEMA, "*.parquet", max_files=1)
        SQ.stream_alerts(spark, src, items, lake)

    _arrive(files[:2], inbox)
    run_all()  # stop after the first arrivals, then restart on the rest
    _arrive(files[2:], inbox)
    run_all()
    run_all()  # nothing new: nothing changes

    raw = lake.table(*SQ.RAW_QUOTES).select(*SQ.QUOTE_COLUMNS)
    assert raw.count() == quotes.select("quote_id").distinct().count()
    assert raw.exceptAll(quotes).count() == 0
    assert_same_rows(lake.table(*SQ.CURRENT).select(*SQ.CLEAN_COLUMNS), S.QUOTE_DEDUP_LATEST_SQL, small_dir)
    assert_same_rows(
        lake.table(*SQ.AVERAGES).select("city_id", "item_code", "nu_ano", "nu_mes", "n_quotes", "avg_price", "min_price", "max_price"),
        S.CITY_ITEM_MONTH_PRICE_SQL,
        small_dir,
    )
    assert_same_rows(lake.table(*SQ.ALERTS).select(*SQ.ALERT_COLUMNS), S.LATE_QUOTE_ALERTS_SQL, small_dir)


def _unescape(text: str) -> str:
    from urllib.parse import unquote

    return unquote(text)


def _made_up_quotes(spark, rows):
    """Invented quotes: (quote_id, city, item, period, price, day entered)."""
    day = dt.datetime(2021, 1, 1, 12)
    full = [(q, city, 1, item, period, price, day, day + dt.timedelta(days=late), None) for q, city, item, period, price, late in rows]
    return spark.createDataFrame(full, PRICE_QUOTES_SCHEMA)


def test_a_batch_rewrites_its_own_cities_only(spark, small_dir, tmp_path):
    items = read_table(spark, small_dir, "basket_items")
    lake = Lake(spark, str(tmp_path / "lake"), "cells_").create_zones()
    groups = {}
    for row in spark.range(40).select("id", group_number("id", CITY_GROUPS).alias("own")).collect():
        groups.setdefault(row.own, row.id)
    one, other = list(groups.values())[:2]
    mate = next(row.id for row in spark.range(100, 300).select("id", group_number("id", CITY_GROUPS).alias("own")).collect() if groups[row.own] == one)

    def run(rows):
        SQ.refresh_averages(lake, SQ.upsert_batch(lake, items, _made_up_quotes(spark, rows)))
        return {tuple(row) for row in lake.table(*SQ.AVERAGES).select("city_id", "item_code", "n_quotes", "avg_price").collect()}

    def files(table, city):
        stored = lake.table(*table).where(F.col("city_id") == city)
        return {row[0] for row in stored.select("_metadata.file_path").distinct().collect()}

    run([(1, one, 1, "01/2021", "1,00", 0), (2, other, 1, "01/2021", "2,00", 0), (3, mate, 1, "01/2021", "3,00", 0)])
    before = {table: files(table, other) for table in (CURRENT, SQ.AVERAGES)}
    stored = run([(4, one, 1, "01/2021", "5,00", 1), (5, one, 2, "01/2021", "7,00", 1)])
    assert stored == {(one, 1, 1, 5.0), (one, 2, 1, 7.0), (other, 1, 1, 2.0), (mate, 1, 1, 3.0)}
    assert {table: files(table, other) for table in (CURRENT, SQ.AVERAGES)} == before


def test_resubmitted_quotes_count_once(spark, tmp_path):
    days = [(1, 7, 0), (2, 7, 0), (1, 7, 0), (3, 7, 3), (3, 7, 3), (4, 7, 9)]
    inbox = tmp_path / "inbox"
    for i, (quote, city, late) in enumerate(days):
        _made_up_quotes(spark, [(quote, city, 1, "01/2021", "1,00", late)]).coalesce(1).write.parquet(str(inbox / f"{i}"))
    source = spark.readStream.schema(PRICE_QUOTES_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 2).parquet(str(inbox))
    found = SQ.stream_daily_counts(spark, source, Lake(spark, str(tmp_path / "lake"), "daily_"))
    assert [row.n_quotes for row in found.orderBy("entry_day").collect()] == [2, 1]


def test_later_quotes_merge_into_the_current_table(spark, small_dir):
    lake = Lake.fresh(spark).create_zones()
    items = read_table(spark, small_dir, "basket_items")

    def clean(rows):
        return typed_quotes(_made_up_quotes(spark, rows), items).where("reason IS NULL")

    merge_current(lake, clean([(1, 1, 1, "01/2021", "1,00", 0), (2, 1, 2, "01/2021", "2,00", 5)]))
    merge_current(lake, clean([(3, 1, 1, "01/2021", "3,00", 1), (4, 1, 2, "01/2021", "4,00", 4), (5, 2, 1, "02/2020", "5,00", 0)]))
    assert {(row.quote_id, row.price_value) for row in lake.table(*CURRENT).collect()} == {(3, 3.0), (2, 2.0), (5, 5.0)}


def test_a_merge_writes_one_file_per_small_partition(spark, small_dir):
    lake = Lake.fresh(spark).create_zones()
    rows = [(n, n % 5, 1 + n % 9, f"01/{2020 + n % 2}", "1,00", 0) for n in range(200)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        SQ.refresh_averages(lake, SQ.upsert_batch(lake, read_table(spark, small_dir, "basket_items"), _made_up_quotes(spark, rows)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for table in (CURRENT, SQ.AVERAGES):
        files = lake.table(*table).select("nu_ano", "nu_grupo", "_metadata.file_path").distinct()
        assert files.count() == files.select("nu_ano", "nu_grupo").distinct().count() > 2
