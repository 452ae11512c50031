"""Near-duplicate embeddings by comparing the vectors that share a cell of random hyperplanes.

1. Equal vectors become one point. Points of a label are put into cells by the sides of random
   hyperplanes on which they lie, several times over. The number of times follows from the
   hyperplanes per cell, so that two linked vectors miss each other in all of them with a
   probability below one in a million, whatever the other vectors look like.
2. All points of a cell are compared, in blocks and in double precision. A link counts in the
   first cell that its two points share.
3. The number of hyperplanes is chosen per label from the cells they would give: a label of
   similar vectors crowds its cells and gets more of them, a small label is compared whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .graph import components

BLOCK = 512  # points compared at once within a cell
MOVED = 500  # comparisons that take as long as moving one point to a cell
PLANES = 40  # at most, per cell
MISS = 1e-6


def _unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1 as bytes; null where a vector can't be compared."""
    for batch in batches:
        out = []
        for vector in batch["vector"]:
            values = np.array(vector.as_py() or [], float)  # null components become nan
            largest = np.abs(values).max(initial=0.0)
            if not np.isfinite(largest) or not largest:
                out.append(None)
                continue
            values = values / largest  # keeps squares of extreme values in range
            out.append((values / np.sqrt(values @ values)).tobytes())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array(out, pa.binary())],
                                         names=["id", "label", "unit"])


def _matrix(units: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return np.frombuffer(b"".join(units.to_pylist())).reshape(len(units), -1)


def _by_group(compare: Callable, keys: list[str], schema: pa.Schema):
    """Apply ``compare`` to runs of rows with equal ``keys``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            found = compare(table)
            if len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], schema=schema)

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch[k].to_numpy() for k in keys]
            new = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            starts = [0, *(np.flatnonzero(new) + 1), batch.num_rows]
            if held and any(held[-1][k][-1].as_py() != batch[k][0].as_py() for k in keys):
                yield from flush()
            for low, high in zip(starts[:-1], starts[1:]):
                if low:
                    yield from flush()
                held.append(batch.slice(low, high - low))
        if held:
            yield from flush()
    return run


def _tables(threshold: float) -> dict[int, int]:
    """How often points must be put into cells of so many hyperplanes."""
    same_side = 1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    tables = {0: 1}
    for bits in range(2, PLANES + 1, 2):
        together = min(same_side ** bits, 1 - MISS)
        if together > MISS:
            tables[bits] = math.ceil(math.log(MISS) / math.log1p(-together))
    return tables


def _codes(tables: dict[int, int]):
    """Add ``codes``: the point's cell in each table of its ``bits`` hyperplanes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[tuple[int, int], np.ndarray] = {}
        for whole in batches:
            sizes, bits = pc.binary_length(whole["unit"]).to_numpy() // 8, whole["bits"].to_numpy()
            for size, own in {*zip(sizes.tolist(), bits.tolist())}:
                batch = whole.take(pa.array(np.flatnonzero((sizes == size) & (bits == own))))
                if (size, own) not in planes:
                    planes[size, own] = np.random.default_rng(size).normal(size=(tables[own], size, own))
                units, powers = _matrix(batch["unit"]), 1 << np.arange(own, dtype=np.int64)
                codes = np.stack([(units @ table > 0) @ powers for table in planes[size, own]], axis=1)
                ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, codes.ravel())],
                                                 names=[*batch.schema.names, "codes"])
    return run


def _with_codes(points: DataFrame, tables: dict[int, int]) -> DataFrame:
    schema = points.withColumn("codes", F.array(F.lit(0).cast("long"))).schema
    return points.mapInArrow(_codes(tables), schema)


def _hyperplanes(points: DataFrame, tables: dict[int, int]) -> DataFrame:
    """(room, bits): the hyperplanes per cell with which a room takes the least work."""
    most = max(tables)
    choices = F.array(*[F.struct(F.lit(b).alias("bits"), F.lit(n).cast("double").alias("tables"))
                        for b, n in tables.items()])
    cells = (_with_codes(points.select("room", "unit", F.lit(most).alias("bits")), {most: 1})
             .groupBy("room", F.col("codes")[0].alias("code")).agg(F.count(F.lit(1)).alias("n"))
             .select("room", "code", "n", F.explode(choices).alias("choice")).select("room", "code", "n", "choice.*")
             .groupBy("room", "bits", "tables", F.expr("code & (shiftleft(1L, bits) - 1)").alias("cell"))
             .agg(F.sum("n").cast("double").alias("n")))
    work = F.col("tables") * F.col("n") * (F.col("n") + MOVED * F.ceil(F.col("n") / BLOCK))
    return (cells.groupBy("room", "bits").agg(F.sum(work).alias("work"))
            .groupBy("room").agg(F.min_by("bits", "work").alias("bits")))


LINKS = pa.schema([("id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def _exact(threshold: float):
    def compare(table: pa.Table) -> list[np.ndarray]:
        """Links between two blocks of a cell, or within one, that no earlier cell holds: links
        per point, and for every linked point a representative that it reaches over them."""
        ids, side, copies = (table[c].to_numpy() for c in ("id", "side", "copies"))
        units = _matrix(table["unit"])
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if side.any():
            linked &= side[:, None] != side[None, :]
        some = np.flatnonzero(linked.any(axis=1))
        ids, copies, linked = ids[some], copies[some], linked[np.ix_(some, some)]
        if len(some):
            for earlier in np.array(table["earlier"].take(pa.array(some)).to_pylist(), np.int64).T:
                linked &= earlier[:, None] != earlier[None, :]
        root = ids.copy()
        while len(some):
            reached = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (reached == root).all():
                break
            root = reached
        links = (linked @ copies).astype(np.int64)
        return [ids[links > 0], links[links > 0], root[links > 0]]
    return compare


def _links(points: DataFrame, threshold: float) -> DataFrame:
    """(id, links, root) from all cells. ``points``: id, room, unit, copies."""
    tables = _tables(threshold)
    rooms = stored(_hyperplanes(points, tables), "hyperplanes")
    points = stored(_with_codes(points.select("id", "room", "unit", "copies").join(rooms, "room"), tables), "codes")
    cell = ["room", "table", "cell"]
    sizes = (points.select("room", F.posexplode("codes").alias("table", "cell")).groupBy(*cell)
             .agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")))
    crowded = stored(sizes.where("blocks > 1"), "crowded-cells")
    blocks = F.coalesce("blocks", F.lit(1))
    members = (points.select("room", "id", "copies", "unit", "codes", F.posexplode("codes").alias("table", "cell"))
               .join(crowded, cell, "left")
               .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select(*cell, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                       (F.col("block") > F.col("other")).cast("int").alias("side"), "id", "copies", "unit",
                       F.slice("codes", F.lit(1), F.col("table")).alias("earlier")))
    keys = [*cell, "low", "high"]
    return stored(members.repartition(*keys).sortWithinPartitions(*keys)
                  .mapInArrow(_by_group(_exact(threshold), keys, LINKS), "id long, links long, root long"), "links")


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = 0.98) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``threshold``.

    Returns one row per input row: the key, ``n_links`` (other vectors linked directly) and
    ``component`` (the smallest key reachable over links, the row's own included). Rows with a
    null label, a null or zero vector, or null or non-finite components link with nothing, nor do
    vectors of different lengths. Repeated rows count as vectors of their own. Other columns are
    ignored.
    """
    rows = rows.select(F.col(key).alias("id"), F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("label"),
                       F.col(vector).cast("array<double>").alias("vector"))
    units = stored(rows.mapInArrow(_unit, "id long, label long, unit binary")
                   .withColumn("room", F.xxhash64("label", F.octet_length("unit")))
                   .withColumn("digest", F.md5("unit")), "units")
    usable = units.where("label is not null and unit is not null")
    points = stored(usable.groupBy("room", "digest", "unit")
                    .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "points")
    found = _links(points, threshold)
    counted = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (points.join(counted, "id", "left")
             .join(components(found, "id", "root").withColumnRenamed("node", "id"), "id", "left")
             .select("room", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    known = usable.select("id", "room", "digest").join(named, ["room", "digest"]).select("id", "n_links", "component")
    alone = (units.where("label is null or unit is null")
             .select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")))
    return known.union(alone).withColumnRenamed("id", key)
