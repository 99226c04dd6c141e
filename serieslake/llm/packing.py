"""Packing documents into token sequences of a fixed length.

Each task packs its own documents in blocks of bounded size, so nothing is
shuffled and no key can grow hot.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.token_bytes import word_tokenizer

END_ID = 1
BLOCK_TOKENS = 4_000_000
COMMON = 48
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Part(NamedTuple):
    """Some consecutive tokens of a document; four bytes a token."""

    doc_id: int
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Part, Part]:
        return self._replace(ids=self.ids[: 4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at :])


def combinations_filling(counts: Counter, window: int) -> list[tuple[int, ...]]:
    """Pairs of lengths, and triples with two common lengths, that fill a window exactly."""
    found = {(a, window - a) for a in counts if 2 * a >= window and window - a in counts}
    common = [length for length, _ in counts.most_common(COMMON)]
    for i, a in enumerate(common):
        found |= {tuple(sorted((a, b, window - a - b), reverse=True)) for b in common[i:] if window - a - b in counts}
    return sorted(found)


def repeat_counts(combos: list[tuple[int, ...]], counts: Counter, sweeps: int = 12) -> list[float]:
    """How often to use each combination: non-negative least squares against the histogram.

    Minimises the squared difference between the pieces used and those there,
    one combination at a time.
    """
    uses = [Counter(combo) for combo in combos]
    norms = [sum(n * n for n in use.values()) for use in uses]
    left, times = dict(counts), [0.0] * len(combos)
    for _ in range(sweeps):
        for j, use in enumerate(uses):
            step = max(-times[j], sum(n * left[length] for length, n in use.items()) / norms[j])
            if step:
                times[j] += step
                for length, n in use.items():
                    left[length] -= n * step
    return times


def pack_block(parts: Iterable[Part], window: int) -> tuple[list[list[Part]], list[Part]]:
    """Full windows from the parts, and the parts of the last window, which is not full.

    Whole windows are cut from long parts first. The rest is packed by
    rounded repeat counts of exact combinations, then greedily: the largest
    part that fits, or a cut through the largest one where none does.
    """
    full, by_length = [], {}
    for part in parts:
        while part.length >= window:
            head, part = part.cut(window)
            full.append([head])
        if part.ids:
            by_length.setdefault(part.length, []).append(part)
    counts = Counter({length: len(own) for length, own in by_length.items()})
    combos = combinations_filling(counts, window)
    times = repeat_counts(combos, counts)
    for time, combo in sorted(zip(times, combos, strict=True), reverse=True):
        possible = min(len(by_length[length]) // n for length, n in Counter(combo).items())
        for _ in range(min(round(time), possible)):
            full.append([by_length[length].pop() for length in combo])
    sizes = sorted(length for length, own in by_length.items() for _ in own)
    last, room = [], window
    while sizes:
        fits = bisect_right(sizes, room)
        part = by_length[sizes.pop(fits - 1)].pop()
        if not fits:
            part, rest = part.cut(room)
            by_length.setdefault(rest.length, []).append(rest)
            insort(sizes, rest.length)
        last.append(part)
        room -= part.length
        if not room:
            full.append(last)
            last, room = [], window
    return full, last


def powers_of_two(parts: list[Part]) -> list[list[Part]]:
    """Cut the parts of an unfinished window into sequences that need no padding."""
    total, parts, sequences = sum(part.length for part in parts), list(parts), []
    for size in (1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1):
        own = []
        while size:
            part = parts.pop(0)
            if part.length > size:
                part, rest = part.cut(size)
                parts.insert(0, rest)
            own.append(part)
            size -= part.length
        sequences.append(own)
    return sequences


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", window: int = 2048) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens without padding.

    A document is its token ids followed by ``END_ID``; a null or empty text
    is that id alone. Every token lies in exactly one piece. Returns one row
    per piece: ``doc_id, start`` (tokens of the document before it),
    ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id`` (unique, with gaps) and ``offset`` (place in the sequence).
    Only the end of each input partition leaves sequences shorter than the
    window; their lengths are powers of two. An empty table gives no rows.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for packed in _blocks(batches, tokenizer_path, window):
            for at in range(0, len(packed), 512):
                some = packed[at : at + 512]
                yield _rows(some, sequence)
                sequence += len(some)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, SCHEMA)


def _blocks(batches: Iterable[pa.RecordBatch], tokenizer_path: str, window: int) -> Iterator[list[list[Part]]]:
    tokenize = word_tokenizer(tokenizer_path)
    end = END_ID.to_bytes(4, "little")
    parts, tokens = [], 0
    for batch in batches:
        doc_ids, texts = batch.columns
        for doc_id, ids in zip(doc_ids.to_pylist(), tokenize(text.as_py() for text in texts), strict=True):
            ids = b"".join(ids) + end
            parts.append(Part(doc_id, 0, ids, len(ids) // 4))
            tokens += len(ids) // 4
            if tokens >= BLOCK_TOKENS:
                full, parts = pack_block(parts, window)
                yield full
                tokens = 0
    full, last = pack_block(parts, window)
    yield full + powers_of_two(last)


def _rows(sequences: list[list[Part]], first: int) -> pa.RecordBatch:
    columns = [[] for _ in range(7)]
    for sequence_id, parts in enumerate(sequences, first):
        offset = 0
        for part in parts:
            for column, value in zip(columns, (part.doc_id, part.start, part.length, part.ids, part.doc_tokens, sequence_id, offset), strict=True):
                column.append(value)
            offset += part.length
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, pa.binary() if name == "ids" else pa.int64()) for name, column in zip(names, columns, strict=True)], names)
