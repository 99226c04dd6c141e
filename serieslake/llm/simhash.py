"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from serieslake.llm.components import connected_components
from serieslake.session import checkpoint_root

HASH_SEED = 42


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased and words are runs of bytes other than ASCII white
    space. Each run of ``shingle`` words, repeats included, is joined by
    blanks and hashed (XXH64); a bit is set if more than half of the hashes
    have it. A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False))
    hashes = np.array([xxh64_intdigest(run, HASH_SEED) for run in runs], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 3) -> Column:
    @arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py(), shingle) for text in texts], pa.int64())

    return of_texts(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``id_col, fingerprint`` (long) and ``component_id``, the smallest
    id reachable over links, one row per document. Null and empty texts have
    fingerprint 0 and link like any other; an empty table gives no rows.

    Distinct fingerprints emit every value within half the distance. Two of
    them lie within the full distance exactly if they share such a value, so
    no link is missed, and a value is shared by few distinct fingerprints
    however many copies a document has.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even: both sides go half the way")
    checkpoint_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("print")).checkpoint()
    firsts = prints.groupBy("print").agg(F.min("id").alias("node"))
    groups = connected_components(_links(firsts, max_bits))
    of_print = firsts.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_print, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def _links(firsts: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``max_bits``.

    Those that share a value all lie within ``max_bits`` of each other, so an
    edge to the first of them is enough.
    """
    flips = [sum(1 << bit for bit in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    flips = [flip - (flip >> 63 << 64) for flip in flips]  # as signed integers
    ball = firsts.withColumn("flip", F.explode(F.array(*map(F.lit, flips)))).select(
        "node", "print", F.col("print").bitwiseXOR(F.col("flip")).alias("shared")
    )
    group = Window.partitionBy("shared").orderBy("node")
    pairs = ball.select("node", "print", F.first("node").over(group).alias("first"), F.first("print").over(group).alias("first_print"))
    within = F.bit_count(F.col("print").bitwiseXOR(F.col("first_print"))) <= max_bits
    return pairs.where("node <> first").where(within).select(F.col("node").alias("a"), F.col("first").alias("b"))
