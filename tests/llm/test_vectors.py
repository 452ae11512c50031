"""Near-duplicate embeddings."""

import numpy as np
import pytest

from starpress.llm import vector_neighbours


def _expected(rows):
    """Compare all pairs of one label."""
    units = {}
    for i, v, label in rows:
        v = None if v is None or None in v else np.array(v, float)
        if label is not None and v is not None and np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()  # the squares of very large and very small values don't fit a double
            units[i] = (label, v / np.linalg.norm(v))
    near = {i: {j for j, (m, w) in units.items() if j != i and m == l and len(v) == len(w) and v @ w >= 0.98}
            for i, (l, v) in units.items()}
    near |= {i: set() for i, _, _ in rows if i not in near}
    component = {}
    for i in sorted(near):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += near[j]
    return {i: (len(near[i]), component[i]) for i in near}


@pytest.mark.parametrize("block", [512, 50])
def test_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_neighbours, "BLOCK", block)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 16))
    vectors[100:250] = vectors[7] + 0.1 * rng.normal(size=(150, 16))  # a cluster around the threshold
    vectors[300:330] = vectors[270:300] * 3  # same direction
    vectors[340:360] = vectors[5]  # copies
    rows = [(i, v.tolist(), i % 2 if i > 350 else 0) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] + [1.0] * 15, 0),
             (1004, vectors[5].tolist(), None), (1005, vectors[5][:8].tolist(), 0), (1006, [1e-200] * 16, 0),
             (1007, [1e200] * 16, 0), (1008, [], 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, links int")
    found = vector_neighbours.near_duplicates(table.repartition(3)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component"]) for r in found} == _expected(rows)


def _found(spark, vectors):
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    return {r["vec_id"]: (r["n_links"], r["component"]) for r in vector_neighbours.near_duplicates(table).collect()}


def test_dense_groups_link_to_each_other(spark):
    rng = np.random.default_rng(1)
    first, other = np.eye(16)[0], np.eye(16)[1]
    second = 0.986 * first + np.sqrt(1 - 0.986 ** 2) * other
    vectors = np.repeat([first, second], 20, axis=0) + 1e-4 * rng.normal(size=(40, 16))
    assert _found(spark, vectors) == {i: (39, 0) for i in range(40)}


@pytest.mark.parametrize("moved", [500, 0])
def test_linked_pairs_in_a_crowded_label(spark, monkeypatch, moved):
    monkeypatch.setattr(vector_neighbours, "MOVED", moved)  # at 0, more hyperplanes pay off
    monkeypatch.setattr(vector_neighbours, "PLANES", 12)
    rng = np.random.default_rng(2)
    vectors = 0.5 * rng.normal(size=(3000, 64)) / 8
    vectors[:, 0] += 1  # a cosine of about 0.8 among all
    towards = rng.normal(size=(3000, 64))
    pairs = np.concatenate([vectors, vectors + 0.2 * towards / np.linalg.norm(towards, axis=1)[:, None]])
    units = pairs / np.linalg.norm(pairs, axis=1)[:, None]
    links = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert links.sum() > 2000
    assert {i: n for i, (n, _) in _found(spark, pairs).items()} == dict(enumerate(links.tolist()))


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_neighbours.near_duplicates(table).count() == 0
