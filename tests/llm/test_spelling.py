"""Spelling variants against a plain comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from serieslake.llm import spelling
from serieslake.llm.spelling import spelling_variants

DOCS = "doc_id long, text string, word string, n int"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None], min_length: int, min_count: int) -> set[tuple]:
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    counts = Counter(word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)))
    words = {word: n for word, n in counts.items() if len(word) >= min_length and n >= min_count}
    near = {word: [other for other in words if one_edit(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, words[word], len(near[word]), words.get(form)))
    return rows


def texts(seed: int, letters: str, sizes: list[int]) -> list[str | None]:
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(700)]
    return [None, "", " 12 ", *(" ".join(rng.choices(words[: rng.choice([9, 60, 700])], k=400)) for _ in range(25))]


@pytest.mark.parametrize(("letters", "sizes", "block", "tile"), [("abÉé", [4, 5, 6, 7], 4096, 512), ("ab", [5, 6, 7, 8, 9], 40, 16), ("Aaÿ×", [5, 6], 25, 512)])
def test_equals_plain_version(spark, monkeypatch, letters, sizes, block, tile):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TILE", tile)
    made = texts(len(letters), letters, sizes)
    found = spelling_variants(spark.createDataFrame([(i, text, "x", None) for i, text in enumerate(made)], DOCS))
    wanted = plain_variants(made, 5, 3)
    assert len(wanted) > 50
    assert {tuple(row) for row in found.collect()} == wanted


def test_chains_and_long_words(spark):
    chain = ["house"] * 40 + ["housed"] * 20 + ["housfd"] * 10 + ["hosfd"] * 5 + ["z" * 3000] * 3 + ["z" * 2999] * 6
    found = {row.word: row for row in spelling_variants(spark.createDataFrame([(1, " ".join(chain), None, None)], DOCS)).collect()}
    assert {row.root for word, row in found.items() if word[0] == "h"} == {"house"}
    assert (found["hosfd"].form, found["hosfd"].form_n) == ("housfd", 10)
    assert found["z" * 3000].form == "z" * 2999


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None, None, None), (2, "", None, None)], DOCS)).count() == 0
    with pytest.raises(ValueError, match="dominance"):
        spelling_variants(spark.createDataFrame([], DOCS), dominance=1)
