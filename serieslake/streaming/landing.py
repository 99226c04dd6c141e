"""Landing files as a stream of arrivals.

Lines of one file may arrive in several batches. Each batch takes the files it
adds lines to whole, checks them, copies their bad lines to quarantine while
they still flow on, and merges them by the incremental refresh. That stores the
lines last, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieslake.lake import Lake
from serieslake.operators.groups import group_number
from serieslake.plans import incremental as I
from serieslake.plans import landing_jobs as L
from serieslake.plans.landing_checks import DIGEST, bad_lines, file_digests, landing_file_check
from serieslake.sources.tables import LANDING_LINES_SCHEMA
from serieslake.streaming.common import run_available, table_stream

FILE_CHECKS = ("raw", "tb_arquivo_verificacao")
FILE_DIGESTS = ("raw", "tb_arquivo_resumo")
BAD_LINES = ("quarantine", "tb_linha_invalida")
# These tables are partitioned by a hash of the file path into so many groups.
FILE_GROUPS = 64


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.withColumn(I.GROUP, group_number("file_path", FILE_GROUPS))


def _replace_files(lake: Lake, rows: DataFrame, files: DataFrame, table: tuple[str, str]) -> None:
    """Put ``rows`` in place of all that a table holds for ``files``.

    Rewrites only the groups of these files.
    """
    rows = _grouped(rows)
    lake.create_empty(rows, *table, partition_by=[I.GROUP])
    groups = _grouped(files).select(I.GROUP).distinct().checkpoint(eager=True)
    others = lake.table(*table).join(groups, I.GROUP, "left_semi").join(files, "file_path", "left_anti")
    I.replace_groups(lake, others.unionByName(rows), groups, table)


def _with_copies(lake: Lake, lines: DataFrame, digests: DataFrame) -> DataFrame:
    """The lines with those of stored files that are, or were, copies of their files."""
    lake.create_empty(_grouped(digests), *FILE_DIGESTS, partition_by=[I.GROUP])
    stored, names = lake.table(*FILE_DIGESTS).drop(I.GROUP), digests.select("file_path")
    before = stored.join(names, "file_path", "left_semi")
    seen = digests.unionByName(before).select(*DIGEST).distinct()
    copies = stored.join(seen, DIGEST, "left_semi").join(names, "file_path", "left_anti")
    return lines.unionByName(lake.table(*I.LINES).join(copies, "file_path", "left_semi").select(*lines.columns))


def landing_batch(lake: Lake, batch: DataFrame) -> None:
    """Check, quarantine and merge one batch of landed lines."""
    I.ensure_tables(lake)
    lines = I.whole_files(lake, I.unseen_lines(lake, batch)).checkpoint(eager=True)
    if lines.isEmpty():
        return
    digests = file_digests(lines).checkpoint(eager=True)
    checks = landing_file_check(_with_copies(lake, lines, digests)).checkpoint(eager=True)
    _replace_files(lake, checks, checks.select("file_path"), FILE_CHECKS)
    _replace_files(lake, bad_lines(lines), digests.select("file_path"), BAD_LINES)
    _replace_files(lake, digests, digests.select("file_path"), FILE_DIGESTS)
    I.refresh_increment(lake, batch)


def stream_landing(spark: SparkSession, source: DataFrame, lake: Lake) -> DataFrame:
    lake.create_zones()
    run_available(source, lambda b, _i: landing_batch(lake, b), f"{lake.root}/_streams/landing", f"{lake.prefix}landing_refresh")
    return lake.table(*L.REFINED_POWER).select(*L.POWER_COLUMNS)


def run_landing_stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    source = table_stream(spark, root, "landing_lines", LANDING_LINES_SCHEMA)
    return stream_landing(spark, source, Lake.fresh(spark, "stream"))
