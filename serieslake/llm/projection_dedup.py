"""Near-duplicate vectors by sorted projection passes.

Every pass sorts the vectors by a long string of random hash bits, so that near
vectors come to stand together, and compares each with its neighbours in a
window of fixed width. Where more vectors than fit into a window begin with the
same bits, all of them are compared with each other, block by block. Groups from
all passes are joined; the links within a group are then counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from serieslake.llm.components import connected_components
from serieslake.llm.vectors import by_length, matrix, usable_vectors
from serieslake.session import checkpoint_root

BITS = 62
# Neighbours that a vector is compared with on each side.
WINDOW = 32
# Chance to miss a pair right at the threshold in all passes.
MISS = 1e-4
BLOCK = 1024
# Rows whose windows are computed as one matrix.
BAND = 128


def run_bits(rows: int) -> int:
    """First hash bits that evenly spread vectors share with half a window of others."""
    return int(math.log2(max(2 * rows / WINDOW, 2)))


def passes_needed(bits: int, threshold: float) -> int:
    """Passes after which a pair at the threshold has shared its first bits, but for a chance of ``MISS``."""
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(MISS) / math.log(1 - together))


def hash_strings(vector: Column, passes: int, seed: int = 11) -> Column:
    """One long per pass: the signs of random projections. All vectors have the same length."""

    @arrow_udf("array<long>")
    def of_vectors(vectors: pa.Array) -> pa.Array:
        rows, rng = matrix(vectors), np.random.default_rng(seed)
        codes = np.empty((len(rows), passes), np.int64)
        for i in range(passes):
            codes[:, i] = (rows @ rng.standard_normal((rows.shape[1], BITS)) > 0) @ (1 << np.arange(BITS))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * passes), pa.array(codes.ravel()))

    return of_vectors(vector)


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Edges ``a, b`` that join all linked vectors (``label, node, vector``) of one length."""
    bits = run_bits(distinct.count())
    hashed = distinct.select("label", "node", "vector", hash_strings(F.col("vector"), passes_needed(bits, threshold)).alias("strings")).checkpoint()
    run = ["pass", "label", "run"]
    first_bits = F.shiftright("string", BITS - bits).alias("run")
    places = hashed.select("label", "node", F.posexplode("strings").alias("pass", "string")).select("label", "node", "pass", first_bits)
    long = places.groupBy(*run).count().where(F.col("count") > WINDOW + 1).select(*run)
    # Vectors are copied for each pass only after it is known which runs are long.
    in_long = places.join(long, run, "left_semi").groupBy("node").agg(F.collect_set("pass").alias("long"))
    marked = hashed.join(in_long, "node", "left").checkpoint()
    is_long = F.coalesce(F.array_contains("long", F.col("pass")), F.lit(False))
    passes = marked.select("label", "node", "vector", "long", F.posexplode("strings").alias("pass", "string")).select("*", first_bits)
    short = passes.where(~is_long).select(*run, "string", "node", "vector").repartitionByRange(*run).sortWithinPartitions("pass", "label", "string", "node")
    windows = short.select("pass", "label", "node", "vector").mapInArrow(_window_links(threshold), "a long, b long")
    return windows.unionByName(_run_links(passes.where(is_long).select(*run, "node", "vector"), threshold))


def _window_links(threshold: float):
    """Edges that join the linked vectors within the windows of sorted rows.

    A run of rows with the same first bits is never dealt out to two tasks.
    """

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch.column(3))
            new = np.column_stack(batch.columns[:2]), batch.column(2).to_numpy(), rows / np.linalg.norm(rows, axis=1, keepdims=True)
            keys, nodes, rows = map(np.concatenate, zip(tail, new, strict=True)) if tail else new
            tail = keys[-WINDOW:], nodes[-WINDOW:], rows[-WINDOW:]
            found = []
            for start in range(0, len(nodes), BAND):
                near = rows[start : start + BAND] @ rows[start : start + BAND + WINDOW].T >= threshold
                a, b = np.nonzero(near)
                inside = (b > a) & (b <= a + WINDOW)
                found.append(start + np.stack([a[inside], b[inside]]))
            a, b = np.concatenate(found, axis=1)
            same = (keys[a] == keys[b]).all(axis=1)
            a, b, group = a[same], b[same], np.arange(len(nodes))
            while (group[a] != group[b]).any():  # one edge a row is enough to hold a group together
                low = np.minimum(group[a], group[b])
                np.minimum.at(group, a, low)
                np.minimum.at(group, b, low)
                group = group[group]
            linked = np.flatnonzero(group != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[group[linked]])], ["a", "b"])

    return link


def _run_links(runs: DataFrame, threshold: float) -> DataFrame:
    """Edges ``a, b`` that join all linked vectors of each run (``pass, label, run, node, vector``).

    A run of more than ``BLOCK`` rows is cut into blocks, and each pair of
    blocks is compared in a cell of its own, so no task holds a long run.
    """
    run = ["pass", "label", "run"]
    sizes = runs.groupBy(*run).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = runs.join(sizes, run)
    blocks = blocks.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = [*run, "i", "j"]
    cells = blocks.select(*run, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "vector")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(batch.column(7))
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            new = np.column_stack([*batch.columns[:6]]), batch.column(6).to_numpy(), rows
            held = tuple(map(np.concatenate, zip(held, new, strict=True))) if held else new
            starts = np.flatnonzero((held[0][1:, :5] != held[0][:-1, :5]).any(axis=1)) + 1
            if len(starts):  # the last cell may go on in the next batch
                yield edges(*(column[: starts[-1]] for column in held), starts[:-1])
                held = tuple(column[starts[-1] :] for column in held)
        if held:
            yield edges(*held, np.empty(0, np.int64))

    def edges(keys: np.ndarray, nodes: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        found = [np.empty((2, 0), np.int64)]
        for start, end in zip([0, *starts], [*starts, len(nodes)], strict=True):
            if end - start > 1:
                own, (i, j) = keys[start:end, 5], keys[start, 3:5]
                left, right = start + np.flatnonzero(own == i), start + np.flatnonzero(own == j)
                found.append(nodes[_joined(rows[left] @ rows[right].T >= threshold, left, right)])
        a, b = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(link, "a long, b long")


def _joined(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One edge a row is enough to hold a group together: from each row to the first left row it is joined to."""
    none = len(left)
    low = np.arange(none)
    while True:
        low_right = np.where(near, low[:, None], none).min(axis=0, initial=none)
        lower = np.minimum(low, np.where(near, low_right, none).min(axis=1, initial=none))
        if (lower == low).all():
            break
        low = lower
    linked = low_right < none
    return np.concatenate([[left, left[low]], [right[linked], left[low_right[linked]]]], axis=1)


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``node, n_links`` for members ``component, node, copies, vector``.

    Compares blocks of a group with each other, so that no task holds more
    than two blocks, and returns counts, not pairs.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sides = F.explode(F.array(F.struct(F.lit(True).alias("left"), F.col("own").alias("i"), F.col("other").alias("j")), F.struct(F.lit(False).alias("left"), F.col("other").alias("i"), F.col("own").alias("j"))))
    cells = blocks.select("component", "node", "copies", "vector", sides.alias("cell")).select("component", "node", "copies", "vector", "cell.*")

    def count(cell: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack(cell["vector"].to_numpy()).astype(np.float64)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        left = cell["left"].to_numpy()
        links = (rows[left] @ rows[~left].T >= threshold) @ cell["copies"].to_numpy()[~left]
        return pd.DataFrame({"node": cell["node"].to_numpy()[left], "links": links})

    return cells.groupBy("component", "i", "j").applyInPandas(count, "node long, links long").groupBy("node").agg((F.sum("links") - 1).alias("n_links"))


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Group vectors of one label that are linked by a cosine of ``threshold`` or more.

    Returns for every row ``id_col, n_links`` (other vectors linked to it
    directly), ``component_id`` (smallest id reachable over links) and
    ``kept`` (whether that is its own). Rows with a null label or an unusable
    vector (see ``usable_vectors``) link with nothing, and vectors of different
    lengths don't link. An empty table gives no rows. Equal vectors are
    compared once.
    """
    checkpoint_root(rows.sparkSession)
    usable = usable_vectors(rows.where(F.col(label_col).isNotNull()), vector_col).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    # Labels of any type are told apart by the smallest node that has them.
    labels = distinct.groupBy("label").agg(F.min("node").alias("number"))
    numbered = distinct.join(labels, "label").select(F.col("number").alias("label"), "node", "vector")
    edges = [_links(rows, threshold) for rows in by_length(numbered, "vector", at_least=2)]
    groups = connected_components(reduce(DataFrame.unionByName, edges) if edges else rows.sparkSession.createDataFrame([], "a long, b long"))
    members = distinct.join(groups, "node").select("component", "node", "copies", "vector")
    links = _count_links(members, threshold)
    nodes = distinct.join(links, "node", "left").join(groups, "node", "left").select(
        "label", "vector", F.coalesce("component", "node").alias("component_id"), F.coalesce("n_links", F.col("copies") - 1).alias("n_links")
    )
    found = usable.join(nodes, ["label", "vector"]).select(F.col("id").alias(id_col), "n_links", "component_id")
    return (
        rows.select(id_col).join(found, id_col, "left")
        .select(id_col, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", id_col).alias("component_id"))
        .withColumn("kept", F.col(id_col) == F.col("component_id"))
    )
