"""Whitening against numpy on the distinct whole-number vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starpress.llm import whitening
from starpress.llm.queries import whitened_vectors


def _vectors(rng, rows, size, scale=1.0):
    return [[rng.gauss(d, scale * (1 + d)) for d in range(size)] for _ in range(rows)]


def _table(spark, vectors):
    rows = [(i, v, "k", [1], 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, key string, x array<int>, at int")


def _expected(vectors, most):
    usable = {i: [math.floor(256 * c) for c in v] for i, v in enumerate(vectors)
              if v and all(c is not None and math.isfinite(c) for c in v)}
    fitted = np.array(sorted({tuple(x) for x in usable.values()}), float)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    order = np.argsort(-values)[:most]
    return usable, fitted, values[order], axes[:, order], values.sum()


@pytest.mark.parametrize("scale", [0.3, 20_000.0])  # small numbers, and some too large to square as longs
def test_whitening_equals_an_eigendecomposition(spark, tmp_path, scale):
    rng = random.Random(2)
    vectors = _vectors(rng, 300, 6, scale)
    vectors += vectors[:90] * 2 + [None, [], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [-0.0] * 6]
    _table(spark, vectors).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    usable, fitted, values, axes, total = _expected(vectors, 4)
    got = whitened_vectors(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"], r["component"]) for r in got) == [(i, c) for i in sorted(usable) for c in range(1, 5)]
    sums = [int(s) for s in fitted.sum(axis=0)]
    signs = {}
    for r in got:
        x, c = usable[r["vec_id"]], r["component"] - 1
        assert r["n"] == len(fitted) and 0 <= r["identity_error"] < 1e-9
        deviation = sum((len(fitted) * entry - s) ** 2 for entry, s in zip(x, sums))
        assert r["deviation"] == (deviation if deviation < 1 << 63 else None)
        assert r["explained"] == pytest.approx(values[c] / total, rel=1e-9)
        want = (np.array(x) - fitted.mean(axis=0)) @ axes[:, c] / math.sqrt(values[c])
        if abs(want) > 1e-3:
            assert signs.setdefault(c, np.sign(want * r["whitened"])) == np.sign(want * r["whitened"])
        assert abs(r["whitened"]) == pytest.approx(abs(want), rel=1e-7, abs=1e-7)


def test_covariance_keeps_small_differences_of_large_numbers():
    x = [[10 ** 9, 10 ** 9 + 1], [10 ** 9 + 1, 10 ** 9 + 3], [10 ** 9 + 3, 10 ** 9 + 2]]
    centre = [10 ** 9, 10 ** 9]
    z = [[a - c for a, c in zip(row, centre)] for row in x]
    squares = {(a, b): sum((row[a] + (row[b] if a != b else 0)) ** 2 for row in z) for a, b in ((0, 0), (0, 1), (1, 1))}
    got = whitening.covariance(3, [sum(c) for c in zip(*x)], centre, squares)
    assert np.allclose(got, np.cov(np.array(z, float).T, bias=True), rtol=1e-15)


@pytest.mark.parametrize("vectors", [[], [None, [math.nan]], [[1.0, 2.0]] * 3])
def test_without_any_variance_there_is_no_component(spark, tmp_path, vectors):
    _table(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_vectors(spark, str(tmp_path)).count() == 0


def test_a_flat_dimension_lowers_the_number_of_components(spark, tmp_path):
    _table(spark, [[float(i), 7.0, float(-2 * i)] for i in range(9)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [r["component"] for r in whitened_vectors(spark, str(tmp_path)).select("component").distinct().collect()] == [1]


def test_vectors_of_different_lengths_are_refused(spark):
    vectors = whitening.whole_vectors(_table(spark, [[1.0, 2.0], [1.0]]))
    with pytest.raises(ValueError):
        whitening.fit(vectors.where(F.lit(True)), 4)
