"""Vector search and grouping against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from serieslake.llm import prefix_forest
from serieslake.llm.prefix_forest import nearest_neighbours
from serieslake.llm.projection_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node long"


@pytest.fixture(scope="module")
def vectors():
    """Random directions, near copies of some, equal copies and unusable rows."""
    rng = np.random.default_rng(1)
    base = rng.standard_normal((300, 16))
    near = np.repeat(base[:6], 40, axis=0) + 0.08 * rng.standard_normal((240, 16))
    whole = np.concatenate([base, near, np.repeat(base[7:8], 60, axis=0)]).astype(np.float32)
    rows = [(i, row.tolist(), i % 2 if i < 300 else 1, 0) for i, row in enumerate(whole)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0]]
    rows += [(1000 + i, row, 1, 0) for i, row in enumerate(odd)] + [(1100, whole[0].tolist(), None, 0)]
    return rows


def usable(vectors):
    kept = [row for row in vectors if row[0] < 1000 or row[0] == 1100]
    return np.array([row[0] for row in kept]), np.array([row[1] for row in kept], np.float64), kept


def test_neighbours(spark, vectors):
    df = spark.createDataFrame(vectors, SCHEMA)
    found = nearest_neighbours(df, df.where("vec_id % 5 = 0"), k=7).toPandas()
    ids, rows, _ = usable(vectors)
    hits, wanted = 0, 0
    for query in ids[ids % 5 == 0]:
        distances = np.sqrt(((rows - rows[ids == query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distances)) if ids[i] != query][:7]
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 8))
        assert np.allclose(own.score, [distances[ids == i][0] for i in own.vec_id], atol=1e-12, rtol=0)
        assert own[["score", "vec_id"]].apply(tuple, axis=1).is_monotonic_increasing
        hits, wanted = hits + len(set(own.vec_id) & set(ids[order])), wanted + 7
    assert set(found.query_id) == set(ids[ids % 5 == 0])
    assert hits / wanted >= 0.95


def test_few_rows_give_all_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1, 0), (1, [0.0, 1.0], 1, 0)], SCHEMA)
    assert [tuple(row)[:3] for row in nearest_neighbours(df, df.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
    assert nearest_neighbours(df, df.limit(0)).count() == 0


def test_groups(spark, vectors):
    found = {row.vec_id: row for row in near_duplicate_vectors(spark.createDataFrame(vectors, SCHEMA)).collect()}
    assert set(found) == {row[0] for row in vectors}
    ids, rows, kept = usable(vectors)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    labels = np.array([-1 if row[2] is None else row[2] for row in kept])
    linked = (rows @ rows.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    component = ids.copy()
    while True:
        low = np.minimum(component, np.where(linked, component, 10**6).min(axis=1))
        if (low == component).all():
            break
        component = low
    for i, vec_id in enumerate(ids):
        row = found[vec_id]
        assert (row.n_links, row.component_id, row.kept) == (linked[i].sum(), component[i], component[i] == vec_id)
    for vec_id in range(1000, 1007):
        assert tuple(found[vec_id]) == (vec_id, 0, vec_id, True)


def test_few_links_into_a_dense_group(spark):
    """Vectors at the rim of many near copies, each linked to one or a few of them."""
    rng = np.random.default_rng(3)
    dense = np.eye(1, 64) + 0.2 / 8 * rng.standard_normal((3000, 64)) * (np.arange(64) > 0)
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    rim = []
    for side in rng.standard_normal((80, 63)):
        side = np.append(0, side / np.linalg.norm(side))
        angles = np.arange(0.7, 0.2, -0.001)
        turned = np.cos(angles)[:, None] * np.eye(1, 64) + np.sin(angles)[:, None] * side
        rim.append(turned[np.argmax((turned @ dense.T).max(axis=1) >= 0.9301)])
    rows = np.concatenate([dense, rim]).astype(np.float32)
    found = near_duplicate_vectors(spark.createDataFrame([(i, row.tolist(), 1, 0) for i, row in enumerate(rows)], SCHEMA)).toPandas().sort_values("vec_id")
    rows = rows.astype(np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    links = (rows @ rows.T >= 0.93).sum(axis=1) - 1
    assert 1 <= links[3000:].min() and np.median(links[3000:]) <= 5
    assert found.n_links.tolist() == links.tolist()
    assert set(found.component_id) == {0}


def test_vectors_of_two_lengths(spark, monkeypatch):
    monkeypatch.setattr(prefix_forest, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(5)
    base = {size: np.repeat(rng.standard_normal((20, size)), 5, axis=0) for size in (8, 12)}
    base = {size: rows + 0.05 * rng.standard_normal(rows.shape) for size, rows in base.items()}
    rows = [(100 * size + i, row.tolist(), 1, 0) for size, own in base.items() for i, row in enumerate(own.astype(np.float32))]
    df = spark.createDataFrame([*rows, (1, [1.0, 2.0], 1, 0)], SCHEMA)
    groups = {row.vec_id: row for row in near_duplicate_vectors(df).collect()}
    found = nearest_neighbours(df, df, k=3).toPandas()
    for size in base:
        own = np.array([row[1] for row in rows if len(row[1]) == size])
        unit = own / np.linalg.norm(own, axis=1, keepdims=True)
        assert [groups[100 * size + i].n_links for i in range(len(own))] == ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()
        distances = np.sqrt(((own[:, None] - own) ** 2).sum(axis=2))
        wanted = np.argsort(distances, axis=1)[:, 1:4] + 100 * size
        hits = [len(set(found.vec_id[found.query_id == 100 * size + i]) & set(near)) for i, near in enumerate(wanted)]
        assert np.mean(hits) / 3 >= 0.95
    assert tuple(groups[1]) == (1, 0, 1, True) and not (found.query_id == 1).any()


def test_text_labels(spark):
    rows = [(i, [1.0, 0.1 * (i % 3)], f"label {i % 4}" if i % 5 else None) for i in range(60)]
    found = {row.vec_id: row for row in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")).collect()}
    for i, _, label in rows:
        mates = [j for j, _, other in rows if label is not None and other == label]
        assert (found[i].n_links, found[i].component_id) == ((len(mates) - 1, min(mates)) if mates else (0, i))


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
