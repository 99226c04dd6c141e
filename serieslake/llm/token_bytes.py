"""Token ids of a text as bytes, by the tokenizer libraries."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Encoding, Tokenizer

from serieslake.llm.bpe_transducer import read_ranks
from serieslake.llm.chunks import BYTE_LEVEL_PATTERN, ChunkMemo, cut_words, piece_of

JOINED = 500
WORD_END = "</w>"


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> ChunkMemo:
    """Token ids (bytes of little-endian uint32) of the blank-separated words of a text.

    For tokenizers that drop white space, never join across it and mark the
    last token of a word with ``</w>``. Special strings in a text count as
    the library's default has it; none is added.
    """
    tokenizer = Tokenizer.from_file(path)
    ends_word = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), bool)
    ends_word[[number for token, number in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    # A mark after letters is a word of its own for the tokenizer.
    marks = {mark: _ids(tokenizer.encode(mark, add_special_tokens=False)).tobytes() for mark in ".,;:!?"}

    def encode(words: list[str]) -> Iterator[bytes]:
        for at in range(0, len(words), JOINED):
            some = words[at : at + JOINED]
            stems = [word[:-1] if word[-1:] in marks else word for word in some]
            # Words of letters have one word end each, so they can be encoded as one text.
            letters = list(dict.fromkeys(filter(str.isalpha, stems)))
            ids = _ids(*tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False))
            cuts = np.flatnonzero(ends_word[ids]) + 1
            known = dict(zip(letters, _slices(ids, cuts), strict=True)) if len(cuts) == len(letters) else {}
            found = {word: known[stem] + marks.get(word[len(stem) :], b"") for word, stem in zip(some, stems, strict=True) if stem in known}
            others = [word for word in some if word not in found]
            encoded = tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
            found.update(zip(others, _slices(_ids(encoded), np.searchsorted(encoded.word_ids, np.arange(len(others)), "right")), strict=True))
            yield from map(found.__getitem__, some)

    return ChunkMemo(lambda text: text.replace("\n", " ").split(" "), encode, size=1_200_000)


@lru_cache(maxsize=2)
def byte_tokenizer(ranks_path: str) -> ChunkMemo:
    """Token ids (bytes of little-endian uint32) of the pieces of a text, by a ``.tiktoken`` file.

    Special strings in a text are ordinary text.
    """
    library = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})

    def encode(keys: list[str]) -> Iterator[bytes]:
        return (array("I", library.encode_ordinary(piece_of(key))).tobytes() for key in keys)

    return ChunkMemo(cut_words, encode, size=1_000_000)


def _ids(encoded: Encoding) -> np.ndarray:
    return np.array(encoded.ids, "<u4")


def _slices(ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    return (ids[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False))
