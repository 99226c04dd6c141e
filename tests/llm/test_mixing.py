"""Source mixing on made-up documents."""

from __future__ import annotations

import random

import pytest

from serieslake.llm.mixing import mix_sources, mixed_texts

DOCS = "doc_id long, text string, source string, size string, weight int"


def water_level(sizes: dict, weights: dict, epochs: float) -> dict:
    """Targets by bisection on the words per weight."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        if sum(min(epochs * sizes[s], weights[s] * level) for s in sizes) < sum(sizes.values()):
            low = level
        else:
            high = level
    return {s: min(epochs * sizes[s], weights[s] * level) for s in sizes}


@pytest.fixture(scope="module")
def docs():
    """One source with most rows, small ones, a null source, odd texts and a repeated row."""
    rng = random.Random(5)
    sources = ["hot"] * 300 + ["b"] * 8 + ["c"] * 20 + [None] * 30 + ["é"] * 5 + ["blank"] * 2
    rows = [(i, " ".join("w" for _ in range(rng.choice([0, 1, 7, 40, 900]))), source, "x", 1) for i, source in enumerate(sources)]
    rows = [(i, "" if source == "blank" else text, source, *more) for i, text, source, *more in rows]
    return [*rows, (1000, None, "b", None, None), (1001, " \t a b\n\nc ", "b", None, None), rows[3], rows[3]]


WEIGHTS = [("hot", 1.0), ("b", 5.0), ("c", 2.0), (None, 5.0), ("blank", 9.0), ("é", 0.5)]


def test_targets_are_met_to_the_word(spark, docs):
    weights = spark.createDataFrame(WEIGHTS, "source string, weight double")
    rows = [tuple(row) for row in mix_sources(spark.createDataFrame(docs, DOCS), weights).collect()]
    assert len(rows) == len(docs)
    source_of = {row[0]: row[2] for row in docs}
    sizes = dict.fromkeys(dict(WEIGHTS), 0)
    for _, text, source, *_ in docs:
        sizes[source] += len((text or "").encode().split())
    wanted = water_level(sizes, dict(WEIGHTS), 3.0)
    taken = dict.fromkeys(sizes, 0)
    for doc_id, size, source_size, target, words in rows:
        source = source_of[doc_id]
        taken[source] += words
        assert source_size == sizes[source]
        assert target == pytest.approx(wanted[source])
        assert 0 <= words <= 3 * size
    assert all(abs(taken[source] - wanted[source]) <= 0.51 for source in sizes)
    assert any(wanted[source] == 3 * sizes[source] > 0 for source in sizes)
    assert sorted(rows) == sorted(map(tuple, mix_sources(spark.createDataFrame(docs[::-1], DOCS).repartition(5), weights).collect()))


def test_texts_of_a_mix(spark, docs):
    table = spark.createDataFrame(docs[:-2], DOCS)
    mix = mix_sources(table, spark.createDataFrame(WEIGHTS, "source string, weight double"))
    texts = mixed_texts(table, mix).toPandas()
    words = texts.text.map(lambda text: len(text.encode().split())).groupby(texts.doc_id).sum().to_dict()
    assert words == {row.doc_id: row.taken for row in mix.where("taken > 0").collect()}
    whole = {row[0]: row[1] for row in docs}
    assert all(whole[row.doc_id].strip(" \t").startswith(row.text.strip(" \t")) for row in texts.itertuples())


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None), (2, "", "a", None, None)]])
def test_nothing_to_take(spark, rows):
    found = mix_sources(spark.createDataFrame(rows, DOCS), spark.createDataFrame([("a", 1.0)], "source string, weight double")).collect()
    assert [(row.doc_id, row.taken, row.target) for row in sorted(found)] == [(row[0], 0, 0.0) for row in rows]


def test_unnamed_sources_are_left_out(spark):
    docs = spark.createDataFrame([(1, "a b", "a", None, None), (2, "a b", "b", None, None)], DOCS)
    found = mix_sources(docs, spark.createDataFrame([("a", 1.0)], "source string, weight double")).collect()
    assert {row.doc_id: row.taken for row in found} == {1: 4, 2: 0}
