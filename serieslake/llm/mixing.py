"""Mixing the documents of many sources to target shares of words.

Sources get shares of all words by weight, but none more than a number of
epochs of its own words. What a source can't take is dealt out again among the
others by weight, until no source is above its limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
# Documents are put in a random order by hash; so many leading bits of it make a bucket.
BUCKET_BITS = 12


def source_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target``, the words to take from each source (``source_size, weight``).

    The targets share out the words of all sources. All unclamped sources take
    the same number of words per weight. Each round sums up what the clamped
    ones leave, which raises that level and may clamp others. Sources without
    words or weight get 0. If all sources are clamped, the rest is not taken.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level, clamped = 0.0, -1
    while True:
        at_limit = (weight > 0) & (limit <= weight * level)
        total = sources.agg(
            F.sum("source_size").alias("words"), F.sum(F.when(at_limit, limit)).alias("taken"),
            F.sum(F.when(~at_limit, weight)).alias("weight"), F.count_if(at_limit).alias("clamped"),
        ).first()
        if total.clamped == clamped or not total.weight:
            break
        clamped, level = total.clamped, ((total.words or 0) - (total.taken or 0.0)) / total.weight
    return sources.withColumn("target", F.least(limit, weight * level))


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``weights`` has ``source`` (distinct, null is a source like any other) and
    ``weight``; a source it lacks has weight 0. Returns one row per document:
    ``id_col``, ``size`` (its words), ``source_size``, ``target`` (words to take
    from its source) and ``taken``, repetitions counted. Null and empty texts
    have no words. An empty table gives no rows.

    Every document of a source is repeated as often as its target holds the
    source whole. The remaining words come from the documents that are first in
    an order drawn from ``seed``; the last of these is taken in part, so that a
    source meets its target to the word. The same input gives the same mix.

    A source of any size is spread over tasks: the words before a document are
    those of the buckets before its own, which are summed first, and of the
    documents before it in its bucket.
    """
    checkpoint_root(docs.sparkSession)
    rank = F.xxhash64(F.lit(seed), F.col(id_col))
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        rank.alias("rank"), F.shiftright(rank, 64 - BUCKET_BITS).alias("bucket"),
    ).checkpoint()
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")).checkpoint()
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    weights = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = source_targets(sources.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").drop("named").checkpoint(), max_epochs)

    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    starts = starts.join(sources.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).select(
        F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), "start", "source_size", "target"
    )
    placed = sizes.join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    before = Window.partitionBy("source", "bucket").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - epochs * F.col("source_size") - F.col("start") - F.coalesce(F.sum("size").over(before), F.lit(0))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of a mix: ``id_col, repetition`` (from 1), ``text``.

    ``mix`` is what ``mix_sources`` returns for ``docs``, whose ids must be
    distinct. A document taken in part gives its first words last, with the white
    space between them.
    """
    shares = mix.where("taken > 0").select(F.col(id_col).alias("mixed"), "size", "taken")
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("whole")).join(shares, F.col("id") == F.col("mixed"))
    rows = rows.withColumn("repetition", F.explode(F.sequence(F.lit(1), times)))
    left = (F.col("taken") - (F.col("repetition") - 1) * F.col("size")).cast("int")
    words = F.regexp_extract_all("whole", F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    part = F.rtrim(F.array_join(F.slice(words, F.lit(1), left), ""))
    return rows.select(F.col("id").alias(id_col), "repetition", F.when(left >= F.col("size"), F.col("whole")).otherwise(part).alias("text"))
