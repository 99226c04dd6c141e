"""Token counts of texts under a byte-level BPE vocabulary.

Many pieces of text are merged at once in flat numpy arrays: in every step
each piece applies its own lowest-ranked pair.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from serieslake.llm.chunks import BYTE_LEVEL_PATTERN, ChunkMemo, cut_words, piece_of

NO_PAIR = np.iinfo(np.int32).max
# Stands for a special token within the keys of a text; no key of cut_words is like it.
SPECIAL = "\r\r"


def byte_letters() -> list[str]:
    """The letter for each byte in byte-level vocabularies: itself if printable, else the next from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class RankMerger:
    """Merges many byte strings at once by a ranked list of pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.of_byte = np.array([vocabulary[letter] for letter in byte_letters()], np.int32)
        self.base = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each piece."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        counts = lengths.copy()
        symbols = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        owners = np.repeat(np.arange(len(pieces)), lengths)
        ranks = self._ranks(symbols, owners, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            lowest = np.repeat(lowest, np.diff(starts, append=len(owners)))
            open_ = lowest < NO_PAIR
            if not open_.all():  # pieces without a pair are done
                symbols, owners, ranks, lowest = symbols[open_], owners[open_], ranks[open_], lowest[open_]
            at = _without_overlap(np.flatnonzero(ranks == lowest))
            if not len(at):
                break
            symbols[at] = self.merged[ranks[at]]
            counts -= np.bincount(owners[at], minlength=len(pieces))
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, owners, ranks = symbols[kept], owners[kept], ranks[kept]
            at = at - np.arange(len(at))
            changed = np.union1d(at, at[at > 0] - 1)
            ranks[changed] = self._ranks(symbols, owners, changed)
        return counts

    def _ranks(self, symbols: np.ndarray, owners: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place; none across two pieces."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = (after > at) & (owners[at] == owners[after])
        return np.where(pair, self.rank(symbols[at], symbols[after]), NO_PAIR)


def _without_overlap(at: np.ndarray) -> np.ndarray:
    """Of places in a row (a pair of equal symbols), every second one from the first."""
    first = np.diff(at, prepend=-2) != 1
    run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
    return at[(np.arange(len(at)) - run) % 2 == 0]


@lru_cache(maxsize=2)
def piece_counter(path: str) -> ChunkMemo:
    """Token counts of the pieces of a text, for the tokenizer file at ``path``.

    The strings of special tokens in a text count as one token.
    """
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in tokenizer["model"]["merges"]]
    merger = RankMerger(tokenizer["model"]["vocab"], merges)
    specials = [token["content"] for token in tokenizer["added_tokens"]]
    between = regex.compile("|".join(map(regex.escape, specials)) or r"(?!)")
    split = regex.compile(BYTE_LEVEL_PATTERN)

    def cut(text: str) -> list[str]:
        if not any(map(text.__contains__, specials)):
            return cut_words(text)
        first, *rest = between.split(text)
        return cut_words(first) + [key for part in rest for key in (SPECIAL, *cut_words(part))]

    def count(keys: list[str]) -> list[int]:
        words = [[] if key == SPECIAL else split.findall(piece_of(key)) for key in keys]
        counts = merger.count([word.encode() for own in words for word in own])
        ends = np.cumsum([len(own) for own in words])
        sums = np.concatenate([[0], np.cumsum(counts)])
        totals = sums[ends] - sums[ends - [len(own) for own in words]]
        return [1 if key == SPECIAL else total for key, total in zip(keys, totals.tolist(), strict=True)]

    return ChunkMemo(cut, count)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of a text; 0 for null and empty texts."""

    @arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        counts = piece_counter(tokenizer_path)
        return pa.array([sum(own) for own in counts(text.as_py() for text in texts)], pa.int64())

    return of_texts(text)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` of every document.

    A null text counts as an empty one. An empty table gives no rows.
    """
    return docs.select(
        F.col(id_col),
        F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
