"""Token-id matrices for training, packed by best fit.

Each task packs its own documents in blocks of bounded size; nothing is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.token_bytes import byte_tokenizer

BLOCK_TOKENS = 4_000_000
SCHEMA = (
    "sequence_id long, n_tokens int, ids binary, segment_ends array<int>, position_ids binary, doc_ids array<long>, doc_starts array<long>"
)


class Capacities:
    """Open sequences by free room, in a segment tree that finds the best fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The fullest sequence with room for ``length`` tokens, and its room."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # the whole subtree to the left is too small or empty
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Indexes of the pieces of each sequence: longest first, each where it leaves least room."""
    capacities, sequences = Capacities(window), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence, room = capacities.take(lengths[i]) or (len(sequences), window)
        if sequence == len(sequences):
            sequences.append([])
        sequences[sequence].append(i)
        if room > lengths[i]:
            capacities.put(room - lengths[i], sequence)
    return sequences


def pack_matrices(
    docs: DataFrame, ranks_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", window: int = 2048
) -> DataFrame:
    """Packed rows of ``window`` token ids, ready for training.

    A document is its token ids followed by ``end_id`` (a null or empty text
    is that id alone); one longer than the window is split into pieces. Every
    token is in exactly one row. Columns: ``sequence_id`` (unique, with gaps),
    ``n_tokens``, ``ids`` (a matrix row: ``window`` little-endian unsigned
    32-bit ids, padded with ``end_id``), ``segment_ends`` (running sum of the
    piece lengths, from 0), ``position_ids`` (little-endian unsigned 32-bit,
    from 0 again at each piece and in the padding), and for each piece
    ``doc_ids`` and ``doc_starts``, the tokens of its document before it. An
    empty table gives no rows.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for pieces in _blocks(batches, ranks_path, end_id, window):
            packed = best_fit([len(piece[2]) // 4 for piece in pieces], window)
            for at in range(0, len(packed), 256):
                rows = [_row(sequence + i, [pieces[k] for k in own], end_id, window) for i, own in enumerate(packed[at : at + 256], at)]
                yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
            sequence += len(packed)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, SCHEMA)


ARROW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(), "n_tokens": pa.int32(), "ids": pa.binary(), "segment_ends": pa.list_(pa.int32()),
        "position_ids": pa.binary(), "doc_ids": pa.list_(pa.int64()), "doc_starts": pa.list_(pa.int64()),
    }
)


def _blocks(batches: Iterable[pa.RecordBatch], ranks_path: str, end_id: int, window: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Pieces (document, start, ids) of at most a window each, some million tokens at a time."""
    encode, end = byte_tokenizer(ranks_path), end_id.to_bytes(4, "little")
    pieces, size = [], 0
    for batch in batches:
        doc_ids, texts = batch.columns
        for doc_id, ids in zip(doc_ids.to_pylist(), encode(text.as_py() for text in texts), strict=True):
            ids = b"".join(ids) + end
            pieces += [(doc_id, at // 4, ids[at : at + 4 * window]) for at in range(0, len(ids), 4 * window)]
            size += len(ids) // 4
            if size >= BLOCK_TOKENS:
                yield pieces
                pieces, size = [], 0
    yield pieces


def _row(sequence_id: int, pieces: list[tuple[int, int, bytes]], end_id: int, window: int) -> dict:
    ids = b"".join(piece[2] for piece in pieces)
    lengths = [len(piece[2]) // 4 for piece in pieces]
    n_tokens = len(ids) // 4
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "ids": ids + end_id.to_bytes(4, "little") * (window - n_tokens),
        "segment_ends": [0, *accumulate(lengths)],
        "position_ids": np.concatenate([np.arange(n, dtype="<u4") for n in (*lengths, window - n_tokens)]).tobytes(),
        "doc_ids": [piece[0] for piece in pieces],
        "doc_starts": [piece[1] for piece in pieces],
    }


def unpack_matrices(packed: DataFrame) -> DataFrame:
    """Pieces ``doc_id, start, ids`` (binary) back from packed rows."""
    piece = F.posexplode("doc_ids").alias("k", "doc_id")
    begin, end = F.col("segment_ends")[F.col("k")], F.col("segment_ends")[F.col("k") + 1]
    return packed.select("ids", "segment_ends", "doc_starts", piece).select(
        "doc_id", F.col("doc_starts")[F.col("k")].alias("start"), F.substring("ids", 4 * begin + 1, 4 * (end - begin)).alias("ids")
    )
