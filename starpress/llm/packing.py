"""Documents packed into token sequences of one capacity, with few sequences and no padding
inside them.

``cut`` turns texts into pieces of at most ``capacity`` tokens; only longer documents are cut.
``pack`` then gives every piece a sequence and an offset. Pieces longer than a third of the
capacity are the hard ones: at most two fit into a sequence. They are matched first, the
longest with the longest partner that still fits. The shorter pieces then go into the tightest
gap that holds them, longest first.

A piece matters to the packing only by its length, and there are no more lengths than the
capacity. So the packing is worked out on the number of pieces per length, and written down as
stretches: "the next n pieces of this length go into these sequences at this offset". Every
piece then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common import stored

# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of one length are numbered in this many groups, so that no task numbers all of them.
GROUPS = 256


def read_vocabulary(path: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def cut(docs: DataFrame, vocabulary: tiktoken.Encoding, capacity: int, end: int, key: str = "doc_id",
        text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids): every document's tokens in pieces of at most ``capacity``.

    A document's tokens are those of its whole text and then ``end``; a null or empty text has
    ``end`` alone. All pieces of a cut document are full but perhaps the first. ``start`` counts
    the document's tokens before the piece; ``ids`` are little-endian 32-bit numbers. Rows with a
    null or repeated key are documents like any other.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, last = shared.value, np.array([end], "<u4")
        for whole in batches:
            for batch in (whole.slice(at, 1024) for at in range(0, whole.num_rows, 1024)):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, value in enumerate(batch["text"]):
                    tokens = np.concatenate([encoding.encode_to_numpy(value.as_py()).astype("<u4"), last])
                    first = len(tokens) % capacity or capacity
                    bounds = [0, *range(first, len(tokens) + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                        ids.append(tokens[start:stop].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    names=["key", "piece", "start", "length", "ids"])

    schema = rows.select("key", F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                         F.lit(0).cast("long").alias("length"), F.lit(None).cast("binary").alias("ids")).schema
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


class Stretch(NamedTuple):
    """Pieces of one length from number ``first`` on: ``each`` to a sequence, from ``sequence`` on,
    the first of them at ``offset``."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def arrange(counts: dict[int, int], capacity: int) -> tuple[list[Stretch], int]:
    """Where the pieces of every length go, and the number of sequences used."""
    left, placed = dict(counts), dict.fromkeys(counts, 0)
    stretches: list[Stretch] = []
    gaps: list[tuple[int, int, int]] = []  # (room left, first sequence, sequences), tightest first
    used = 0

    def place(length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        stretches.append(Stretch(length, placed[length], sequence, each, offset))
        placed[length] += pieces
        left[length] -= pieces

    large = sorted(length for length in counts if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((p for p in reversed(large) if p <= min(length, capacity - length)
                            and left[p] > (p == length)), None)
            if partner is None:
                pairs, filled = left[length], length
                place(length, pairs, used, 1, 0)
            else:
                pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
                filled = length + partner
                place(length, pairs, used, 1, 0)
                place(partner, pairs, used, 1, length)
            if filled < capacity:
                insort(gaps, (capacity - filled, used, pairs))
            used += pairs

    for length in sorted((length for length in counts if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                room, sequence, sequences = gaps.pop(at)
            else:
                room, sequence, sequences = capacity, used, -(-left[length] // (capacity // length))
                used += sequences
            each = room // length
            pieces = min(left[length], each * sequences)
            place(length, pieces, sequence, each, capacity - room)
            full, rest = divmod(pieces, each)
            for room_left, first, n in ((room - each * length, sequence, full),
                                        (room - rest * length, sequence + full, int(rest > 0)),
                                        (room, sequence + full + (rest > 0), sequences - full - (rest > 0))):
                if n and room_left:
                    insort(gaps, (room_left, first, n))
    return stretches, used


def _places(stretches: list[Stretch], schema: StructType):
    """A function that looks up sequence and offset by a piece's length and number."""
    table = np.array(sorted(stretches), np.int64).reshape(-1, 5)
    starts = (table[:, 0] << 44) | table[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, place = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            found = table[np.searchsorted(starts, (length << 44) | place, side="right") - 1]
            rank = place - found[:, 1]
            columns = {name: batch[name] for name in batch.schema.names}
            columns["sequence_id"] = pa.array(found[:, 2] + rank // found[:, 3])
            columns["offset"] = pa.array(found[:, 4] + rank % found[:, 3] * length)
            yield pa.RecordBatch.from_arrays([columns[c] for c in schema.names], names=schema.names)

    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The pieces of a sequence lie one after another from offset 0 on. Columns of these two names
    are replaced, all others kept. An empty table gives an empty result.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_place", "_group", "_number")]
    # The place in the stored table tells equal rows apart.
    rows = stored(pieces.select(*kept, F.monotonically_increasing_id().alias("_place")), "pieces")
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("_place"), F.lit(GROUPS)))
    counts = stored(rows.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    per_length = counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # at most ``capacity`` rows
    stretches, _ = arrange({row["length"]: row["n"] for row in per_length}, capacity)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("_place")) - 1
    numbered = (rows.withColumn("_within", within).join(firsts, ["length", "_group"])
                .select(*kept, (F.col("_first") + F.col("_within")).alias("_number")))
    schema = pieces.select(*kept, F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInArrow(_places(stretches, schema), schema)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of every sequence, from packed pieces that hold ``ids``.

    A sequence is never longer than the capacity, so putting it together takes bounded memory.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("hex"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(F.transform(parts, lambda p: p["hex"]), ""))
                                             .alias("ids"))
