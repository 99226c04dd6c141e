"""Byte-level BPE encoding and decoding as streams.

The vocabulary is read as a finite-state transducer over bytes. A state holds
every place where the next token may still begin, with the token before it;
states and their moves are worked out when a text first needs them. A token
is written as soon as all readings agree on it, which the longest token of
the vocabulary bounds.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from serieslake.llm.chunks import BYTE_LEVEL_PATTERN, ChunkMemo, cut_words, piece_of

ROOT = 0
MAX_STATES = 200_000
# Bytes after which the tokens of a long piece are written as far as they are certain.
LOOKAHEAD = 1024
DECODE_TOKENS = 8192


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class Transducer:
    """Encodes byte strings by token ranks, one byte at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.child: dict[int, int] = {}
        self.token: list[int | None] = [None]
        self.depth = [0]
        for token, rank in ranks.items():
            node = ROOT
            for byte in token:
                if (after := self.child.get(node << 8 | byte)) is None:
                    after = self.child[node << 8 | byte] = len(self.token)
                    self.token.append(None)
                    self.depth.append(self.depth[node] + 1)
                node = after
            self.token[node] = rank
        self.inner = {key >> 8 for key in self.child}
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.halves: dict[bytes, list[bytes]] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((ROOT, None),)
        self.states = [start]
        self.number = {start: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.follows: dict[tuple[int, int], bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece of the split pattern."""
        if len(self.states) > MAX_STATES:
            self._forget()
        state, ends, written, moves = 0, [], [], self.moves
        for start in range(0, len(piece), LOOKAHEAD):
            if start:
                sure = self._agreed(state, ends)
                written += self._walk(ends, sure)
                del ends[:sure]
            for byte in piece[start : start + LOOKAHEAD]:
                state, token = moves.get(state << 8 | byte) or self._move(state, byte)
                ends.append(token)
        return written + self._walk(ends, len(ends))

    def _walk(self, ends: list[int], at: int) -> list[int]:
        """The tokens up to a place, from the last token at each place."""
        tokens = []
        while at:
            tokens.append(ends[at - 1])
            at -= self.size[tokens[-1]]
        return tokens[::-1]

    def _agreed(self, state: int, ends: list[int]) -> int:
        """The last place at which a token ends in all readings of a state."""
        places = {len(ends) - self.depth[node] for node, _ in self.states[state]}
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - self.size[ends[last - 1]])
        return places.pop()

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Work out the state after ``byte`` and the last token of the text so far.

        A reading is (place in the vocabulary tree, last whole token before
        it). Exactly one reading can end a token here, since the encoding of
        what was read so far is unique.
        """
        readings, ended = [], None
        for node, last in self.states[state]:
            after = self.child.get(node << 8 | byte)
            if after is None:
                continue
            token = self.token[after]
            if ended is None and token is not None and (last is None or self._may_follow(last, token)):
                ended = token
            if after in self.inner:
                readings.append((after, last))
        found = (*readings, (ROOT, ended))
        number = self.number.setdefault(found, len(self.states))
        if number == len(self.states):
            self.states.append(found)
        self.moves[state << 8 | byte] = move = (number, ended)
        return move

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their bytes are merged by rank.

        They do unless, at some rank, a symbol at the end of the left token
        and one at the start of the right token would merge with each other
        before either merges within its own token.
        """
        if (known := self.follows.get((left, right))) is None:
            starts = self._edge(self.bytes_of[right], 0)
            known = self.follows[left, right] = not any(
                (rank := self.ranks.get(a + b)) is not None and rank < until_a and rank <= until_b
                for a, until_a in self._edge(self.bytes_of[left], 1)
                for b, until_b in starts
            )
        return known

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """Symbols at the start (0) or end (1) of a token while it is merged, and the rank that ends each."""
        edge, until = [(token, len(self.ranks) + 1)], token
        while len(until) > 1:
            part = self._halves(until)[side]
            edge.append((part, self.ranks[until]))
            until = part
        return edge

    def _halves(self, token: bytes) -> list[bytes]:
        """The two symbols whose merge makes a token."""
        if token not in self.halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self.halves[token] = parts
        return self.halves[token]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> ChunkMemo:
    """Token ids (bytes of 32-bit integers) of the pieces of a text."""
    transducer, split = Transducer(read_ranks(path)), regex.compile(BYTE_LEVEL_PATTERN)

    def encode(keys: list[str]) -> Iterator[bytes]:
        for key in keys:
            piece = piece_of(key)
            words = [piece] if key.isalpha() else split.findall(piece)  # letters are one word
            yield b"".join(array("i", transducer.encode(word.encode())).tobytes() for word in words)

    return ChunkMemo(cut_words, encode, size=800_000)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> pa.Array:
    """Token bytes by id; null for ids without a token."""
    ranks = read_ranks(path)
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def decode_stream(parts: Iterable[np.ndarray], tokens: pa.Array) -> Iterator[str]:
    """Text of a stream of token ids that arrives in parts, as soon as its characters are whole.

    Bytes that are not UTF-8 become U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in parts:
        found = tokens.take(pa.array(ids))
        if found.null_count:
            raise ValueError("an id has no token")
        size = pc.sum(pc.binary_length(found)).as_py() or 0
        yield decoder.decode(memoryview(found.buffers()[2] or b"")[:size])
    yield decoder.decode(b"", final=True)


def _encoded(texts: pa.Array, ranks_path: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(own), np.int32) for own in piece_encoder(ranks_path)(text.as_py() for text in texts)]


def _decoded(ids: np.ndarray, tokens: pa.Array) -> str:
    return "".join(decode_stream((ids[i : i + DECODE_TOKENS] for i in range(0, len(ids), DECODE_TOKENS)), tokens))


def _id_lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def encode_text(text: Column, ranks_path: str) -> Column:
    """Token ids of a text as ``array<int>``; none for null and empty texts."""

    @arrow_udf("array<int>")
    def of_texts(texts: pa.Array) -> pa.Array:
        return _id_lists(_encoded(texts, ranks_path))

    return of_texts(text)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """Text of an ``array<int>`` of token ids; empty for null."""

    @arrow_udf("string")
    def of_ids(rows: pa.Array) -> pa.Array:
        tokens = vocabulary(ranks_path)
        return pa.array([_decoded(row.values.to_numpy(), tokens) if row.is_valid else "" for row in rows], pa.string())

    return of_ids(ids)


def round_trip(text: Column, ranks_path: str) -> Column:
    """The ``ids`` of a text and the ``text`` decoded from them, as a struct.

    The same as ``encode_text`` and ``decode_ids`` in one visit to Python, with
    each text encoded once.
    """

    @arrow_udf("ids array<int>, text string")
    def of_texts(texts: pa.Array) -> pa.Array:
        rows, tokens = _encoded(texts, ranks_path), vocabulary(ranks_path)
        return pa.StructArray.from_arrays([_id_lists(rows), pa.array([_decoded(ids, tokens) for ids in rows], pa.string())], ["ids", "text"])

    return of_texts(text)
