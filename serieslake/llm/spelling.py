"""Spelling variants: frequent words that are one edit away from more frequent ones.

Words meet in buckets of words with the same first or the same last half. In a
bucket, blocks of words are laid out as padded matrices of code points and
compared whole: two words are one edit apart if their common prefix and suffix
together reach the longer length less one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.session import checkpoint_root

RUN = regex.compile(r"[A-Za-zÀ-ÿ]+")
# Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
# Words to a block; a longer bucket is compared block by block.
BLOCK = 4096
# Rows and columns of a matrix of word pairs. Short buckets share one.
TILE = 512


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters, with A-Z in lower case, and how often they occur."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(RUN.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield _rows(counts)
                    counts.clear()
        yield _rows(counts)

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rows(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def code_points(words: np.ndarray) -> np.ndarray:
    """The words (fixed-width text) as columns: one row per place, padded with zeros; bytes if they suffice."""
    points = np.ascontiguousarray(words.view(np.uint32).reshape(len(words), -1).T)
    return points.astype(np.uint8) if points.max(initial=0) < 256 else points


def shared_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of words, given as columns of code points.

    That of equal words may come out longer than they are.
    """
    shape = left.shape[1], right.shape[1]
    same, length = np.ones(shape, bool), np.zeros(shape, np.uint8 if len(left) < 128 else np.int32)
    for a, b in zip(left, right, strict=False):
        same &= a[:, None] == b
        if not same.any():
            break
        length += same.view(np.uint8)
    return length


def _cells(words: DataFrame) -> DataFrame:
    """The words (``word, n``) dealt out to cells in which every pair one edit apart meets.

    Take a pair whose shorter word has m code points. One edit leaves the first
    m // 2 of them as they are, or else the last m - m // 2. A word therefore
    goes to one bucket for each half, both as the shorter and as the longer
    word of a pair. Buckets of more than ``BLOCK`` words are cut into blocks,
    and each pair of blocks has a cell of its own.
    """
    size = F.length("word")
    keys = []
    for m, longer in ((size, False), (size - 1, True)):
        half = F.floor(m / 2).cast("int")
        for side, part in (("first", F.left("word", half)), ("last", F.right("word", m - half))):
            keys.append(F.struct(F.concat_ws(" ", m, F.lit(side), part).alias("bucket"), F.lit(longer).alias("longer"), (F.lit(0) if side == "first" else half).alias("half")))
    rows = words.select("word", "n", F.explode(F.array(*keys)).alias("key")).select("word", "n", "key.*")
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1").select("bucket", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"))
    rows = rows.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.concat_ws(" ", "bucket", F.least("own", "other"), F.greatest("own", "other"))
    return rows.select(cell.alias("cell"), F.signum(F.col("own") - F.col("other")).cast("int").alias("block"), "word", "n", "longer", "half")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of the sorted cells the number of words one edit apart and the most frequent of them."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table]).combine_chunks()
        if held.num_rows < TILE:
            continue
        starts = _starts(held)
        if len(starts) > 1:  # the last cell may go on in the next batch
            yield from _compare_cells(held.slice(0, starts[-1]), starts[:-1])
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield from _compare_cells(held, _starts(held))


def _starts(rows: pa.Table) -> np.ndarray:
    cells = rows["cell"].combine_chunks()
    return np.append(0, 1 + np.flatnonzero(pc.not_equal(cells[1:], cells[:-1]).to_numpy(zero_copy_only=False)))


def _compare_cells(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Whole cells, as many at a time as fit into one matrix."""
    cell = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, rows.num_rows)))
    ends = np.append(starts[1:], rows.num_rows)
    first = 0
    while first < len(starts):
        last = max(first, int(np.searchsorted(ends, starts[first] + TILE, "right")) - 1)
        part = slice(starts[first], ends[last])
        yield _nearest(rows.slice(part.start, part.stop - part.start), cell[part])
        first = last + 1


def _nearest(rows: pa.Table, cell: np.ndarray) -> pa.RecordBatch:
    words, n = np.array(rows["word"].to_pylist(), str), rows["n"].to_numpy()
    order = np.lexsort((words, -n))  # the best neighbour comes first
    words, n, cell = words[order], n[order], cell[order]
    block, longer, half = (rows[name].to_numpy()[order] for name in ("block", "longer", "half"))
    size = np.char.str_len(words)
    forward, backward = code_points(words), code_points(np.array([word[::-1] for word in words.tolist()]))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    left = right = np.arange(len(words))
    if block.all():  # only pairs from different blocks
        left, right = np.flatnonzero(block < 0), np.flatnonzero(block > 0)
    for i in range(0, len(left), TILE):
        a = left[i : i + TILE]
        for j in range(i if left is right else 0, len(right), TILE):
            b = right[j : j + TILE]
            start = shared_length(forward[:, a], forward[:, b])
            most = np.maximum(size[a][:, None], size[b])
            found = (start + shared_length(backward[:, a], backward[:, b]) >= most - 1) & (start < most) & (cell[a][:, None] == cell[b])
            found &= ~(longer[a][:, None] & longer[b]) & ((block[b] == 0) | (block[a][:, None] != block[b]))
            # Pairs that also share their first half are found in its bucket.
            found &= (start < half[b]) | (half[b] == 0)
            near[a] += found.sum(axis=1)
            best[a] = np.minimum(best[a], np.where(found.any(axis=1), b[found.argmax(axis=1)], len(words)))
            if left is not right or i != j:
                near[b] += found.sum(axis=0)
                best[b] = np.minimum(best[b], np.where(found.any(axis=0), a[found.argmax(axis=0)], len(words)))
    some = np.flatnonzero(near)
    columns = words[some].tolist(), near[some], words[best[some]].tolist(), n[best[some]]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], schema=NEAR)


NEAR = pa.schema({"word": pa.string(), "n_near": pa.int64(), "best": pa.string(), "best_n": pa.int64()})


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best, best_n`` for each word that others are one edit away from.

    ``best`` is the most frequent of these, of several the first in code-point order.
    """
    cells = _cells(words)
    # Comparing takes long for few bytes, so the number of tasks must not follow from the bytes.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = cells.repartition(tasks, "cell").sortWithinPartitions("cell").mapInArrow(_compare, "word string, n_near long, best string, best_n long")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "first.best", (-F.col("first.less")).alias("best_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain from each ``word`` over its ``form`` ends.

    Every round doubles the length of the chains followed. Chains have no loops.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2, text_col: str = "text") -> DataFrame:
    """Groups the words of all texts around their usual spelling.

    Words are the runs of Latin letters of at least ``min_length`` code points
    that occur ``min_count`` times or more. Returns for each ``word``: ``form``,
    its most frequent neighbour by one edit, if that is at least ``dominance``
    (over 1) times as frequent, else null; ``root``, where the forms lead in the
    end; ``n``, ``n_near`` (neighbours) and ``form_n``. Null and empty texts
    have no words; without words there are no rows.
    """
    if dominance <= 1:
        raise ValueError("dominance must be over 1: forms must be more frequent than their variants")
    checkpoint_root(docs.sparkSession)
    words = count_words(docs, text_col).where((F.length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint()
    near = near_words(words)
    usual = F.col("best_n") >= F.col("n") * dominance
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best")).alias("form"), F.when(usual, F.col("best_n")).alias("form_n")
    ).checkpoint()
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
