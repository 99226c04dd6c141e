"""Removal of boilerplate lines that many sites share.

Only DataFrame expressions: no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.session import checkpoint_root

# Lines whose sketched number of sites is this near the threshold (relative) are counted exactly.
# Over ten standard errors of a sketch with 2^12 registers.
NEAR = 0.2
# White space that may stand around a line, the CR of CR LF texts included.
SPACE = " \t\r\x0b\x0c\xa0\ufeff"


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines found on at least ``min_sites`` distinct sites.

    ``lines`` has ``key`` (a line's hash), ``site``, ``id`` and ``pos``.
    Returns ``key`` and ``first``, the place (id, pos) of its first
    occurrence. Sites are counted by HyperLogLog sketches that merge in the
    aggregation; lines near the threshold are counted again exactly.
    """
    spread = lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"), F.min(F.struct("id", "pos")).alias("first")
    ).where(F.col("sites") >= min_sites * (1 - NEAR)).checkpoint()
    sure = F.col("sites") > min_sites * (1 + NEAR)
    near = lines.join(spread.where(~sure).select("key"), "key", "left_semi").select("key", "site").distinct()
    exact = near.groupBy("key").agg(F.count("*").alias("exact")).where(F.col("exact") >= min_sites).select("key")
    return spread.where(sure).select("key", "first").unionByName(spread.where(~sure).join(exact, "key").select("key", "first"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Documents without the lines that at least ``min_sites`` sites share.

    Returns all rows and columns of ``docs``, with ``text_col`` cut. The first
    occurrence of a shared line (smallest id, then position) stays, so no
    text is lost altogether. Lines are compared without the white space around
    them; blank lines stay. A null site counts as one site of its own. Null
    and empty texts and texts without shared lines stay as they are; a text of
    shared lines only becomes empty. An empty table gives no rows.

    Only hashes and places of lines are shuffled by line, and each text once
    by document. A very common line is spread by partial aggregation and by
    the splitting of skewed joins.
    """
    checkpoint_root(docs.sparkSession)
    lines = (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), F.posexplode(F.split(F.col(text_col), "\n")).alias("pos", "line"))
        .withColumn("line", F.btrim("line", F.lit(SPACE)))
        .where("line <> ''")
        .select("id", "site", "pos", F.struct(F.xxhash64("line"), F.xxhash64(F.lit(1), "line")).alias("key"))
        .checkpoint()
    )
    shared = shared_lines(lines, min_sites)
    places = lines.join(shared, "key").where(F.struct("id", "pos") != F.col("first")).groupBy("id").agg(F.sort_array(F.collect_list("pos")).alias("drop"))
    whole = docs.select(F.struct("*").alias("doc"))
    text, drop = F.col("doc")[text_col], F.col("drop")
    cut = F.when(drop.isNull(), text).otherwise(_without(text, drop))
    joined = whole.join(places, F.col("doc")[id_col] == F.col("id"), "left")
    return joined.select(*((cut if name == text_col else F.col("doc")[name]).alias(name) for name in docs.columns))


def _without(text: Column, drop: Column) -> Column:
    """Text without the lines at the sorted positions ``drop``: the runs of lines between them, joined."""
    lines = F.split(text, "\n")
    before = F.concat(F.array(F.lit(-1)), drop)
    after = F.concat(drop, F.array(F.size(lines)))
    runs = F.zip_with(before, after, lambda a, b: F.slice(lines, a + 2, b - a - 1))
    return F.array_join(F.flatten(runs), "\n")
