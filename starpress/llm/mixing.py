"""Mixing sources to target weights by pivotal rounding.

Each source gets a share of all words. A document's expected number of copies is its
source's target divided by the source's size: a whole part, taken as it is, and a
fraction, which must be rounded so that the source still meets its target. Pivotal
rounding pairs two fractional documents and moves words from one to the other until one
of them is whole; the other goes on to the next pairing. Every pairing keeps the expected
words of the pair, and each document keeps its expected copies. Small groups are rounded
side by side; the one unrounded document each leaves behind is paired further up a tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, stored

LEAF_ROWS = 16_384
FAN_IN = 64
_NEARLY = 1e-9


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to one row per source (columns source, source_size).

    Weights are dealt to the sources in code point order (null last), repeating. A target
    stops at ``most`` times the source's size; what is left over is shared by weight among
    the others until none is above. Filling all sources to a common level per unit of weight
    gives this at once: the level is the largest that any prefix of the sources, ordered by
    how soon they are full, allows.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    full = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (sources.withColumn("_w", F.element_at(table, (turn % len(weights) + 1).cast("int")))
            .withColumn("_cap", most * F.col("source_size").cast("double"))
            .withColumn("_full_at", F.col("_cap") / F.col("_w"))
            .withColumn("_capped", F.coalesce(F.sum("_cap").over(
                full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("_rest", F.sum("_w").over(full.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_all", F.sum("source_size").over(everything))
            .withColumn("_level", F.max((F.col("_all") - F.col("_capped")) / F.col("_rest")).over(everything))
            .withColumn("target", F.least("_cap", F.col("_level") * F.col("_w")))
            .select("source", "source_size", "target"))


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round the fractions of consecutive rows with one (source_no, bucket).

    Rows with column ``open`` true at the end are the ones left between 0 and 1.
    """
    held = None  # [group, row number in ``out``, fraction, words]
    carried: dict | None = None

    for batch in batches:
        rows = batch.to_pylist()
        if carried is not None:
            rows.insert(0, carried)
            held[1] = 0
        for at, row in enumerate(rows):
            if row is carried:
                continue
            group, p, words = (row["source_no"], row["bucket"]), row["fraction"], row["size"]
            row["open"] = False
            if p <= _NEARLY or p >= 1 - _NEARLY:
                row["fraction"] = float(round(p))
                continue
            if held is None or held[0] != group:
                if held is not None:
                    rows[held[1]].update(fraction=held[2], open=True)
                held = [group, at, p, words]
                continue
            _, other, q, more = held
            gain = min(p * words, (1 - q) * more)  # words that can move from this row to the held one
            loss = min(q * more, (1 - p) * words)  # and the other way
            if row["draw"] * (gain + loss) < loss:
                p, q = p - gain / words, q + gain / more
            else:
                p, q = p + loss / words, q - loss / more
            if p <= _NEARLY or p >= 1 - _NEARLY:
                row["fraction"] = float(round(p))
                if q <= _NEARLY or q >= 1 - _NEARLY:
                    rows[other].update(fraction=float(round(q)))
                    held = None
                else:
                    held[2] = q
            else:
                rows[other].update(fraction=float(round(q)))
                held = [group, at, p, words]
        carried = rows.pop(held[1]) if held is not None else None
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)
    if carried is not None:
        carried.update(fraction=held[2], open=True)
        yield pa.RecordBatch.from_pylist([carried], schema=batch.schema)


def _rounded(rows: DataFrame) -> DataFrame:
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (rows.repartition(parts, "source_no", "bucket")
                   .sortWithinPartitions("source_no", "bucket", "order", "key"))
    return stored(sorted_rows.mapInArrow(_pair_up, rows.schema), "rounding")


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns one row per input row: the key, ``size`` (words), ``source_size``, ``target``
    (words the document's source should give), ``copies`` (0 to ``most``) and ``taken``
    (size times copies). The taken words of a source differ from its target by less than
    one document. Null or empty texts have no words and take the whole part of their
    expected copies. The same input and seed give the same result; rows equal in all columns are
    interchangeable. Other columns of the input are ignored.
    """
    sized = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                               F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, most)
    numbered = stored(targets.withColumn("source_no", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last()))), "targets")
    leaves = max(1, math.ceil(sized.count() / LEAF_ROWS))
    expected = F.least(F.lit(float(most)),
                       F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rows = (sized.alias("d").join(numbered.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("key", "size", "source_no", "source_size", "target",
                    F.floor(expected + _NEARLY).cast("int").alias("whole"),
                    F.when(F.col("size") > 0, F.greatest(F.lit(0.0), expected - F.floor(expected + _NEARLY)))
                    .otherwise(0.0).alias("fraction"),
                    F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(leaves)).alias("bucket"),
                    F.xxhash64(F.lit(seed), "key").alias("order"),
                    F.lit(0.0).alias("draw"), F.lit(False).alias("open")))
    finished, level = [], 0
    while True:
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "key"), F.lit(1 << 52)) / float(1 << 52)
        rows = _rounded(rows.withColumn("draw", draw))
        finished.append(rows.where(~F.col("open")))
        rows = rows.where("open")
        level += 1
        if leaves == 1:
            break
        leaves = math.ceil(leaves / FAN_IN)
        rows = rows.withColumn("bucket", F.floor(F.col("bucket") / FAN_IN)).withColumn("open", F.lit(False))
    # At the root one fractional document per source is left; a draw decides it.
    last = F.pmod(F.xxhash64(F.lit(seed), F.lit(-1), "key"), F.lit(1 << 52)) / float(1 << 52)
    out = rows.withColumn("fraction", (last < F.col("fraction")).cast("double"))
    for part in finished:
        out = out.union(part)
    copies = (F.col("whole") + F.round("fraction")).cast("int")
    return out.select(F.col("key").alias(key), "size", "source_size", "target", copies.alias("copies"),
                      (F.col("size") * copies).alias("taken"))


def repeat_by_copies(docs: DataFrame, decisions: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as its decision says.

    Rows that share a key can't be told apart: all are taken as often as the most taken one.
    """
    chosen = decisions.where("copies > 0").groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies"))
    return (docs.join(chosen, F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[docs[c] for c in docs.columns]))
