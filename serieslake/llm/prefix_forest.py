"""Nearest neighbours by a forest of sorted hash strings.

The index is cut into shards, and each shard holds, for every tree, its rows
sorted by a long hash string. A query starts at the longest prefixes it
shares with rows of any tree and goes up one letter at a time in all trees
together, until the chance that a nearer row was missed is small enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.llm.vectors import by_length, matrix, usable_vectors
from serieslake.session import checkpoint_root

TREES = 64
BITS = 24
SHARD_ROWS = 32_768
QUERY_BLOCK = 20_000
FOUND = "query_id long, vec_id long, score double"


class Forest:
    """One shard: vectors, and per tree their order by hash string."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.radius = np.sqrt((vectors**2).sum(axis=1).max())
        self.planes = np.random.default_rng(seed).standard_normal((TREES, vectors.shape[1] + 1, BITS))
        self.lifted = self._lift(vectors)
        self.orders, self.sorted = [], []
        for planes in self.planes:
            codes = self._codes(self.lifted, planes)
            self.orders.append(np.argsort(codes, kind="stable"))
            self.sorted.append(codes[self.orders[-1]])

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        """Points on a sphere whose angles follow the Euclidean distances of the vectors."""
        scaled = vectors / self.radius
        height = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        lifted = np.column_stack([scaled, height])
        return lifted / np.linalg.norm(lifted, axis=1, keepdims=True)

    def _codes(self, lifted: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (lifted @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, recall: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and distances of its nearest rows, nearest first."""
        lifted = self._lift(queries)
        steps = np.arange(BITS + 1)  # letters cut off at the end of the string
        low, high = (np.empty((len(queries), BITS + 1, TREES), np.int64) for _ in range(2))
        for tree, planes in enumerate(self.planes):
            prefixes = self._codes(lifted, planes)[:, None] >> steps
            low[:, :, tree] = np.searchsorted(self.sorted[tree], prefixes << steps)
            high[:, :, tree] = np.searchsorted(self.sorted[tree], (prefixes + 1) << steps)
        for i, query_id in enumerate(query_ids):
            yield self._ascend(query_id, queries[i], lifted[i], low[i], high[i], k, recall)

    def _ascend(self, query_id: int, query: np.ndarray, lifted: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
        seen = self.ids == query_id
        best, distances = np.empty(0, np.int64), np.empty(0)
        first = int(np.argmax((high - low).sum(axis=1) > k))
        for cut in range(first, BITS + 1):
            found = np.zeros(len(self.ids), bool)
            for order, a, b in zip(self.orders, low[cut], high[cut], strict=True):
                found[order[a:b]] = True
            new = np.flatnonzero(found & ~seen)
            seen |= found
            best = np.concatenate([best, new])
            distances = np.concatenate([distances, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))])
            kept = np.lexsort((self.ids[best], distances))[:k]
            best, distances = best[kept], distances[kept]
            if len(best) == k:
                same_letter = 1 - math.acos(float(np.clip((self.lifted[best] @ lifted).min(), -1, 1))) / math.pi
                if (1 - same_letter ** (BITS - cut)) ** TREES <= 1 - recall:
                    break
        return self.ids[best], distances


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of each query by Euclidean distance.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (the distance, in
    double precision); ties go to the smaller id. A row with the query's own
    id is left out. ``recall`` is the share of true neighbours to expect.
    Unusable vectors (see ``usable_vectors``) take no part, and a query's
    neighbours have as many components as it has. Without queries or rows there
    is no result.

    All rows are searched, shard by shard and without a shuffle. Queries are
    sent to them in blocks of about ``QUERY_BLOCK``, one pass each, so that the
    driver never holds more than one block.
    """
    checkpoint_root(rows.sparkSession)
    rows = usable_vectors(rows, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    queries = usable_vectors(queries, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    parts = []
    for of_length in by_length(queries, "vector"):
        size = F.size("vector")
        same_length = rows.where(size == of_length.select(size).first()[0])
        blocks = of_length.count() // QUERY_BLOCK + 1
        for block in range(blocks):
            some = of_length.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
            if some.num_rows:
                part = same_length.mapInArrow(_searcher(some, k, recall), FOUND)
                parts.append(part.checkpoint() if blocks > 1 else part)
    found = reduce(DataFrame.unionByName, parts) if parts else rows.sparkSession.createDataFrame([], FOUND)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(queries: pa.Table, k: int, recall: float):
    query_ids = queries["id"].to_numpy()
    vectors = matrix(queries["vector"].combine_chunks())

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _shards(batches):
            forest = Forest(ids, rows)
            for at in range(0, len(query_ids), 500):
                some = query_ids[at : at + 500]
                found = list(forest.search(some, vectors[at : at + 500], k, recall))
                columns = [np.repeat(some, [len(own) for own, _ in found]), np.concatenate([own for own, _ in found]), np.concatenate([score for _, score in found])]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_id", "vec_id", "score"])

    return search


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    held, n = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append((batch.column(0).to_numpy(), matrix(batch.column(1))))
            n += batch.num_rows
        if n >= SHARD_ROWS:
            yield tuple(map(np.concatenate, zip(*held, strict=True)))
            held, n = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))
