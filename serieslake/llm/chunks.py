"""Token values of texts, looked up word by word.

Byte-pair tokenizers never join characters across the start of white space
that follows a word. A text can therefore be cut there, and each distinct
piece needs to be tokenized only once per Python worker. The memory for that
is bounded: a full memo is emptied and filled again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, compress, count, islice, repeat
from operator import is_
from typing import Any

import regex

# Split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK_CHARS = 1_000_000

_PIECES = regex.compile(r"\s*\S+|\s+")
# White space other than blank and line feed, and runs of white space: cut with the pattern above.
_RARE = [*"\t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0     　", *map(chr, range(0x2000, 0x200B)), "  ", "\n\n", " \n"]


def cut_words(text: str) -> list[str]:
    """Keys of the pieces of a text, each a word with the white space before it.

    A leading blank is left out of the key, since most pieces have one. Keys
    of pieces without it start with a line feed (part of the piece) or with a
    carriage return (not part of it). ``piece_of`` gives the piece.
    """
    if any(map(text.__contains__, _RARE)):
        return ["\r" + piece for piece in _PIECES.findall(text)]
    first, *rest = text.replace("\n", " \n").split(" ")
    return ["\r" + first, *rest]


def piece_of(key: str) -> str:
    """The piece of text that a key of ``cut_words`` stands for."""
    return key[1:] if key[:1] == "\r" else key if key[:1] == "\n" else " " + key


class ChunkMemo:
    """Values of text pieces, computed for many new pieces at once.

    ``cut`` gives the keys of a text, ``compute`` the values of a list of
    keys. At most ``size`` values are kept, or those of one block of texts.
    """

    def __init__(self, cut: Callable[[str], list[str]], compute: Callable[[list[str]], Iterable[Any]], size: int = 400_000):
        self.cut, self.compute, self.size = cut, compute, size
        self.known: dict[str, Any] = {}

    def __call__(self, texts: Iterable[str | None]) -> Iterator[Iterator[Any]]:
        """For each text (null: empty) the values of its pieces, in order.

        The values of a text must be used up before those of the next.
        """
        for block in _blocks(texts):
            cut = [self.cut(text) for text in block]
            keys = list(chain.from_iterable(cut))
            values = list(map(self.known.get, keys))
            gaps = list(compress(count(), map(is_, values, repeat(None))))
            if gaps:
                new = list({keys[i] for i in gaps})
                if len(self.known) + len(new) > self.size:
                    self.known.clear()
                self.known.update(zip(new, self.compute(new), strict=True))
                for i in gaps:
                    values[i] = self.known[keys[i]]
            found = iter(values)
            for own in cut:
                yield islice(found, len(own))


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block
