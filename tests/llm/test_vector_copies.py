"""Near copies among embeddings, on vectors made up for these tests, against a comparison of all pairs."""

import numpy as np
import pytest

from clicktable.llm import vector_copies as module
from clicktable.llm.vector_copies import vector_copies

SCHEMA = "vec_id long, embedding array<float>, n_links string, component_id int"


def grouped_vectors(groups=40, most=30, dims=24, seed=3):
    draw = np.random.default_rng(seed)
    rows = []
    for _ in range(groups):
        base = draw.standard_normal(dims)
        for _ in range(draw.integers(1, most)):
            rows.append(base + draw.uniform(0, 0.35) * draw.standard_normal(dims))
    return [r.astype(np.float32).tolist() for r in rows]


def expected(vectors, least):
    points = np.array(vectors, float)
    points /= np.linalg.norm(points, axis=1)[:, None]
    linked = points @ points.T >= least
    np.fill_diagonal(linked, False)
    part = np.arange(len(points))
    for _ in part:
        part = np.minimum(part, np.where(linked, part, len(part)).min(axis=1))
    return list(zip(linked.sum(axis=1).tolist(), part.tolist()))


@pytest.mark.parametrize("block", [2048, 7])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)  # lists in one block, and in many
    monkeypatch.setattr(module, "SURE", 99)  # visit every list that can hold a link
    vectors = grouped_vectors()
    vectors += vectors[:5]
    rows = spark.createDataFrame([(i, v, None, 0) for i, v in enumerate(vectors)], SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_copies(rows).collect()}
    assert [found[i] for i in range(len(vectors))] == expected(vectors, 0.95)


def test_usual_visits_find_nearly_all_links(spark):
    vectors = grouped_vectors(groups=150, dims=64, seed=5)
    rows = spark.createDataFrame([(i, v, None, 0) for i, v in enumerate(vectors)], SCHEMA)
    links = sum(r.n_links for r in vector_copies(rows).collect())
    want = sum(n for n, _ in expected(vectors, 0.95))
    assert 0.999 * want <= links <= want


def test_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [inf, 1.0]), (6, [nan, 1.0]),
        (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 0.0]), (9, [-1.0, 0.0]), (10, [1e30, 1e30]), (11, [3e-30, 3e-30]),
    ]
    data = spark.createDataFrame([(i, v, "x", 0) for i, v in rows], SCHEMA)
    found = sorted(((r.vec_id or 0), r.n_links, r.component_id, r.kept) for r in vector_copies(data).collect())
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9)]
    assert found == [(0, 0, None, True), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *alone, (10, 1, 10, True), (11, 1, 10, False)]
    assert vector_copies(data.limit(0)).count() == 0
    assert [tuple(r) for r in vector_copies(data.filter("vec_id = 3")).collect()] == [(3, 0, 3, True)]
