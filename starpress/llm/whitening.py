"""Whitening of embeddings: their principal components, scaled to unit variance.

Vector entries become whole numbers, so that sums over any number of rows are exact. A
covariance comes from variances alone: cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. Tasks add
up the squares of every dimension and of the sum of every two dimensions, measured from a whole
number near the mean; Spark adds the tasks' totals. What is left is one number per two
dimensions, from which the components are computed at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

# Entries are counted in steps of 1/256.
STEPS = 256
# Largest whole-number entry. Beyond it, a long couldn't hold the sum of many rows.
LARGEST = 1 << 40
# Entries up to this distance from the centre are squared and added as 64-bit numbers.
SMALL = 1 << 20
ROWS_AT_ONCE = 1024


def whole_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, x): every vector's entries as whole numbers of steps, rounded down.

    Vectors that are null or empty, hold a null, an entry that isn't finite or one beyond four
    billion are left out.
    """
    entries = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS))
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * STEPS < LARGEST, F.lit(False)))
    # Not a number counts as greater than any number, so it fails the comparison as well.
    return table.where(usable & (F.size(vector) > 0)).select(F.col(key).alias("key"), entries.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    column = batch["x"]
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _square_sums(centre: np.ndarray):
    """Per task: for dimensions a < b the sum of squares of their summed distances from the centre,
    and for a = b that of the dimension itself."""
    size = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((size, size), object)
        for whole in batches:
            for batch in (whole.slice(at, ROWS_AT_ONCE) for at in range(0, whole.num_rows, ROWS_AT_ONCE)):
                z = (_matrix(batch) - centre).T
                if np.abs(z).max() > SMALL:
                    z = z.astype(object)  # numbers of any length: slower, and as exact
                for a in range(size):
                    sums = z[a] + z[a:]
                    sums[0] = z[a]
                    totals[a, a:] += (sums * sums).sum(axis=1)
        a, b = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()),
                                          pa.array([str(t) for t in totals[a, b]])], names=["a", "b", "total"])

    return run


def covariance(rows: int, sums: list[int], centre: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix, each entry rounded only once."""
    off = [s - rows * c for s, c in zip(sums, centre)]  # what the centre misses the mean by, times the rows

    def variance(a: int, b: int) -> int:  # of a dimension or a sum of two, times the squared row count
        return rows * squares[a, b] - (off[a] if a == b else off[a] + off[b]) ** 2

    matrix = np.empty((len(sums), len(sums)))
    for a, b in squares:
        twice = 2 * variance(a, a) if a == b else variance(a, b) - variance(a, a) - variance(b, b)
        matrix[a, b] = matrix[b, a] = twice / (2 * rows * rows)
    return matrix


@dataclass
class Whitening:
    """Principal components of a set of vectors."""

    rows: int  # distinct vectors
    sums: list[int]  # per dimension
    components: np.ndarray  # component x dimension, unit length, by falling variance
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Rows x components. The whole part of the mean is taken off exactly, before the rest."""
        whole = np.array([s // self.rows for s in self.sums], np.int64)
        rest = np.array([s % self.rows / self.rows for s in self.sums])
        return ((x - whole) - rest) @ self.components.T / np.sqrt(self.variances)


def _products(model: Whitening):
    """Per task: sums of products of every two whitened components, and of each alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.variances)
        totals = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                white = model.apply(_matrix(batch))
                totals += white.T @ np.column_stack([white, np.ones(len(white))])
        a, b = np.indices(totals.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(totals.ravel())],
                                         names=["a", "b", "total"])

    return run


def fit(vectors: DataFrame, most: int) -> Whitening:
    """Up to ``most`` components of the distinct vectors ``x``; none if there is no vector.

    Dimensions whose variance is nothing but rounding give no component: equal vectors have none.
    All vectors must have the same number of entries.
    """
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    per_dimension = (distinct.select(F.posexplode("x").alias("at", "entry")).groupBy("at")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("entry").cast("decimal(38,0)")).alias("s"))
                     .orderBy("at").collect())  # one row per dimension
    if not per_dimension:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    rows, sums = per_dimension[0]["n"], [int(row["s"]) for row in per_dimension]
    if any(row["n"] != rows for row in per_dimension):
        raise ValueError("the vectors differ in their number of entries")
    centre = [s // rows for s in sums]
    squares = (distinct.mapInArrow(_square_sums(np.array(centre, np.int64)), "a int, b int, total string")
               .groupBy("a", "b").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    matrix = covariance(rows, sums, centre, {(r["a"], r["b"]): int(r["total"]) for r in squares.collect()})
    variances, components = np.linalg.eigh(matrix)
    order = np.argsort(-variances, kind="stable")[:most]
    order = order[variances[order] > np.trace(matrix) * len(sums) * np.finfo(float).eps]
    model = Whitening(rows, sums, components[:, order].T, variances[order], variances[order] / np.trace(matrix))
    if len(order):
        totals = np.zeros((len(order), len(order) + 1))
        for r in (distinct.mapInArrow(_products(model), "a int, b int, total double")
                  .groupBy("a", "b").agg(F.sum("total").alias("total")).collect()):
            totals[r["a"], r["b"]] = r["total"] / rows
        mean = totals[:, -1]
        error = totals[:, :-1] - np.outer(mean, mean) - np.eye(len(order))
        model.identity_error = float(np.abs(error).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(key, whitened, deviation): a vector's components, and the sum over its dimensions of the
    squares of n * x - S, with n vectors fitted and S their sum. ``deviation`` is exact; it is null
    where a long can't hold it."""
    sums = np.array(model.sums, object)
    n, sum_square = model.rows, int((sums * sums).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                exact = x.astype(object) if np.abs(x).max() > SMALL else x
                squares, products = (exact * exact).sum(axis=1), exact.astype(object) @ sums
                deviations = [n * n * int(q) - 2 * n * int(p) + sum_square for q, p in zip(squares, products)]
                white = pa.array(list(model.apply(x)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], white, pa.array([d if d < 1 << 63 else None for d in deviations], pa.int64())],
                    names=["key", "whitened", "deviation"])

    schema = vectors.select("key", F.lit(None).cast("array<double>").alias("whitened"),
                            F.lit(None).cast("long").alias("deviation")).schema
    return vectors.mapInArrow(run, schema)
