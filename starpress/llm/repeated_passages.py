"""Removal of passages that already occur in an earlier document.

A byte goes if it lies in a 50-byte string that also starts in a document with a smaller id.

Equal strings must meet in one task without sending every string around. Each 50-byte string
belongs to its anchor, the 24-byte substring with the smallest hash in it: equal strings have
equal anchors. A first pass counts in how many documents each anchor occurs; only strings
whose anchor is repeated go on.

Neighbouring strings go on together as a passage, which ends at certain anchors, so copied text
has the same passages wherever it stands. A passage that an earlier document holds too is removed
whole, and all its strings are in the earlier document. So each different passage needs to be
compared only once, for its first document. This leaves little more than the surroundings of edits.

Within the different passages, strings that share a repeated anchor travel together as one fragment.
Fragments are compared through a Burrows-Wheeler transform. Starting from the whole suffix
order, every interval of suffixes is extended backward by one byte at a time, breadth first,
so all repeated strings of length 1, 2, 3, ... appear in turn. Intervals left with a single
suffix are given up, and the expansion stops at 50 bytes. What remains are the groups of equal
50-byte strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpress.session import shuffles_dropped

from .common import stored, stored_alone, utf8

ANCHOR = 24
# Runs of one anchor in a passage, on average, as a power of two. Longer passages are fewer, but an
# edit spoils more of the text around it.
PASSAGE_BITS = 4
# Bits of the filter of repeated anchors (32 MB). A fuller filter lets more fragments through
# and changes no result.
FILTER_BITS = 28
COUNTED_BITS = 40  # leading bits of an anchor's hash that are counted
BUCKET_BITS = 10  # of these, the ones that choose where an anchor is counted
SLICE_BITS = 15
LONGEST_RUN = 256  # strings per fragment
PART = 1 << 20  # bytes of text handled at once
COMPARED = 1 << 19  # bytes of fragments compared at once; small, so that the arrays stay in cache
MERGED = 1 << 26  # bytes of fragments searched for copies at once
# An anchor whose different fragments have more bytes than this is compared string by string.
CROWDED = 1 << 24
SPLIT_SCHEMA = "anchor long, piece binary, id long, text_hash long, start long"


def _anchors(text: np.ndarray, length: int) -> np.ndarray:
    """The anchor's hash of every ``length``-byte string in the text."""
    def joined(left: np.ndarray, right: np.ndarray, by: int) -> np.ndarray:
        size = min(len(left), len(right) - by)
        return (left[:size] ^ (left[:size] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right[by:by + size]

    one = text.astype(np.uint64) + np.uint64(1)
    two = joined(one, one, 1)
    four = joined(two, two, 2)
    eight = joined(four, four, 4)
    sixteen = joined(eight, eight, 8)
    hashes = joined(sixteen, eight, 16)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    window, covered = length - ANCHOR + 1, 1
    least = hashes
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    # The least hashes are all small. Multiplied, they spread over all values again, and so over the filter.
    return least * np.uint64(0x9E3779B97F4A7C15)


def _runs(batches: Iterator[pa.RecordBatch], length: int):
    """Texts in parts of about ``PART`` bytes, with their runs of strings of one anchor.

    Yields the batch, the joined bytes, and for every run: row, start in the joined bytes,
    start in the text, number of strings, anchor.
    """
    def work_off(batch, parts):
        sizes = np.array([len(p) for _, _, p in parts])
        text = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
        ends = np.cumsum(sizes)
        anchors = _anchors(text, length)
        part_of = np.repeat(np.arange(len(parts)), sizes)[:len(anchors)]
        at = np.arange(len(anchors))
        valid = at + length <= ends[part_of]
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (part_of[1:] != part_of[:-1])
        first = np.flatnonzero(new & valid)
        if not len(first):
            return None
        # A run ends at the next run or where its part has no whole string left.
        following = np.minimum(np.append(np.flatnonzero(new), len(anchors))[np.cumsum(new)[first]],
                               ends[part_of[first]] - length + 1)
        count = following - first
        cuts = -(-count // LONGEST_RUN)
        again = np.repeat(np.arange(len(first)), cuts)
        shift = (np.arange(len(again)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * LONGEST_RUN
        start = first[again] + shift
        part = part_of[start]
        rows, offsets = np.array([r for r, _, _ in parts]), np.array([o for _, o, _ in parts])
        return (batch, text, rows[part], start, start - (ends - sizes)[part] + offsets[part],
                np.minimum(count[again] - shift, LONGEST_RUN), anchors[start])

    for batch in batches:
        parts, held = [], 0
        for row, value in enumerate(batch["text"]):
            text = value.as_py()
            for at in range(0, max(0, len(text) - length + 1), PART):
                parts.append((row, at, text[at:at + PART + length - 1]))
                held += len(parts[-1][2])
                if held >= PART:
                    if found := work_off(batch, parts):
                        yield found
                    parts, held = [], 0
        if parts and (found := work_off(batch, parts)):
            yield found


def repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """A filter with a bit for every anchor that occurs in two or more texts."""
    rest = COUNTED_BITS - BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's different anchors, four bytes each, by bucket."""
        for _, _, rows, _, _, _, anchors in _runs(batches, length):
            anchors = (anchors >> np.uint64(64 - COUNTED_BITS)).astype(np.int64)
            order = np.lexsort((rows, anchors))
            rows, anchors = rows[order], anchors[order]
            new = np.append(True, (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1]))
            buckets, starts = np.unique(anchors[new] >> rest, return_index=True)
            ends = np.append(starts, new.sum()).astype(np.int32) * 4
            packed = (anchors[new] & ((1 << rest) - 1)).astype("<u4")
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.Array.from_buffers(
                pa.binary(), len(buckets), [None, pa.py_buffer(ends), pa.py_buffer(packed)])], names=["bucket", "anchors"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bits of anchors that arrive more than once."""
        found = [np.zeros(0, np.int64)]
        for batch in batches:
            found += [bucket << rest | np.frombuffer(packed.as_py(), "<u4").astype(np.int64)
                      for bucket, packed in zip(batch["bucket"].to_pylist(), batch["anchors"])]
        anchors = np.sort(np.concatenate(found))
        bits = anchors[1:][anchors[1:] == anchors[:-1]] >> (COUNTED_BITS - FILTER_BITS)
        numbers, starts = np.unique(bits >> SLICE_BITS, return_index=True)
        slices = []
        for inside in np.split(bits & ((1 << SLICE_BITS) - 1), starts[1:]) if len(bits) else []:
            slices.append(np.zeros(1 << SLICE_BITS, bool))
            slices[-1][inside] = True
            slices[-1] = np.packbits(slices[-1]).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(slices, pa.binary())],
                                         names=["slice", "bits"])

    bits = texts.mapInArrow(count, "bucket int, anchors binary").repartition("bucket")
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    size = (1 << SLICE_BITS) // 8
    with shuffles_dropped(texts.sparkSession):
        slices = bits.mapInArrow(fill, "slice long, bits binary").collect()  # as large as the filter at most
    for row in slices:
        out[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def _fragments(known: object, length: int, passages: bool = False):
    """Text around repeated anchors: a piece for every run of strings of one anchor, or for a passage of
    neighbouring runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch, text, rows, start, offset, count, anchors in _runs(batches, length):
            bit = (anchors >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            hit = np.flatnonzero(bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
            ends = start[hit] + count[hit]
            if passages and len(hit):
                own = anchors[hit]
                new = np.append(True, (start[hit[1:]] != ends[:-1]) | (own[1:] == own[:-1])
                                | (own[1:] & np.uint64((1 << PASSAGE_BITS) - 1) == 0))
                ends = ends[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
                hit = hit[new]
            sizes = ends - start[hit] + length - 1
            ends = np.cumsum(sizes)
            data = text[np.repeat(start[hit] - ends + sizes, sizes) + np.arange(sizes.sum())]
            pieces = pa.Array.from_buffers(pa.binary(), len(hit), [None, pa.py_buffer(
                np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(data)])
            of = pa.array(rows[hit])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[hit].view(np.int64)), pieces, batch["id"].take(of), batch["text_hash"].take(of),
                 pa.array(offset[hit])], names=["anchor", "piece", "id", "text_hash", "start"])
    return run


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different fragment among those held at once, with its first and last document."""
    def work_off(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = pa.Table.from_batches(held).group_by(["anchor", "piece"]).aggregate([("id", "min"), ("id", "max")])
        return iter(merged.select(["anchor", "piece", "id_min", "id_max"])
                    .rename_columns(["anchor", "piece", "first", "latest"]).to_batches())

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= MERGED:
            yield from work_off(held)
            held, size = [], 0
    if held:
        yield from work_off(held)


def transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of the circular text, exact to ``depth`` symbols (0 to 256), and its
    Burrows-Wheeler transform."""
    rank, covered = np.zeros(len(text), np.int64), 7
    for k in range(covered):
        rank = rank << 9 | np.roll(text, -k)
    while True:
        order = np.argsort(rank)
        values = rank[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.append(False, values[1:] != values[:-1]))
        if covered >= depth:
            return order, text[order - 1]
        rank = rank * len(text) + np.roll(rank, -covered)
        covered *= 2


def repeated_strings(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings of ``length`` symbols without a 0 that occur more than once, and
    the number of each start's group of equal strings."""
    order, last = transform(text, length)
    back = np.empty(len(text), np.int32)  # from a suffix to the one that starts a symbol earlier
    back[np.argsort(last, kind="stable")] = np.arange(len(text), dtype=np.int32)
    back[last == 0] = -1
    symbol = np.sort(text)
    places, interval = np.arange(len(text), dtype=np.int32), np.zeros(len(text), np.int32)
    came_from, reached = np.zeros(len(text), np.int32), np.zeros(len(text), bool)
    for _ in range(length):
        extended = back[places]
        usable = extended >= 0
        extended = extended[usable]
        came_from[extended] = interval[usable]
        reached[extended] = True
        places = np.flatnonzero(reached).astype(np.int32)  # in suffix order again
        reached[places] = False
        source, first = came_from[places], symbol[places]
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = (source[1:] != source[:-1]) | (first[1:] != first[:-1])
        wide = ~(new[:-1] & new[1:])  # more than one suffix in the interval
        interval = np.cumsum(new[:-1], dtype=np.int32)[wide]
        places = places[wide]
    return order[places], interval


def _first_documents(pieces: list[bytes], firsts: np.ndarray, length: int):
    """For runs of strings in each piece, the smallest document that holds them.

    Gives piece number, first string, end, document.
    """
    if not pieces:
        return (np.zeros(0, np.int64),) * 4
    sizes = np.array([len(p) for p in pieces]) + 1
    joined = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int16) + 1
    joined[np.cumsum(sizes) - 1] = 0
    of, begins = np.repeat(np.arange(len(pieces)), sizes), np.cumsum(sizes) - sizes
    document = firsts[of]
    starts, groups = repeated_strings(joined, length)
    if len(starts):
        bounds = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        least = np.minimum.reduceat(document[starts], bounds)
        document[starts] = np.repeat(least, np.diff(np.append(bounds, len(starts))))
    valid = np.arange(len(joined)) < (begins + sizes - length)[of]
    new = np.append(True, (document[1:] != document[:-1]) | (of[1:] != of[:-1]))
    first = np.flatnonzero(new & valid)
    end = np.append(np.flatnonzero(new), len(joined))[np.cumsum(new)[first]]
    end = np.minimum(end, (begins + sizes - length)[of[first]])
    return of[first], first - begins[of[first]], end - begins[of[first]], document[first]


COMPARED_COLUMNS = ["anchor", "piece_hash", "low", "high", "document", "piece"]


def _compare(length: int):
    """Compare fragments that arrive sorted by anchor, in groups of whole anchors.

    Gives runs of strings with the first document that holds them. The fragments of an anchor
    that has too many come back as they are, in column ``piece``.
    """
    def work_off(table: pa.Table) -> pa.RecordBatch:
        anchors = table["anchor"].to_numpy()
        edge = np.append(np.append(True, anchors[1:] != anchors[:-1]), True)
        alone = edge[:-1] & edge[1:]  # nothing to compare with: one document is first for all strings
        single, rest = np.flatnonzero(alone), np.flatnonzero(~alone)
        sizes, firsts = pc.binary_length(table["piece"]).to_numpy()[single], table["first"].to_numpy()
        piece, low, high, document = (np.concatenate(x) for x in zip(
            (single, np.zeros(len(single), np.int64), sizes.astype(np.int64) - length + 1, firsts[single]),
            _first_documents(table["piece"].take(pa.array(rest)).to_pylist(), firsts[rest], length)))
        piece[len(single):] = rest[piece[len(single):]]
        # A string matters if some document that holds it comes after its first document.
        later = document < table["latest"].to_numpy()[piece]
        piece, low, high, document = piece[later], low[later], high[later], document[later]
        of = pa.array(piece)
        return pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks().take(of), table["piece_hash"].combine_chunks().take(of),
             pa.array(low), pa.array(high), pa.array(document), pa.nulls(len(piece), pa.binary())], names=COMPARED_COLUMNS)

    def unsolved(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {name: pa.nulls(batch.num_rows, pa.int64()) for name in ("low", "high")}
        return pa.RecordBatch.from_arrays(
            [batch["anchor"], batch["piece_hash"], columns["low"], columns["high"], batch["first"], batch["piece"]],
            names=COMPARED_COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, crowded = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch["anchor"].to_numpy()
            if crowded is not None:
                cut = int(np.searchsorted(anchors, crowded, side="right"))
                yield unsolved(batch.slice(0, cut))
                batch, anchors = batch.slice(cut), anchors[cut:]
                if not len(anchors):
                    continue
                crowded = None
            held.append(batch)
            size += batch["piece"].nbytes
            if size < COMPARED:
                continue
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut or held[0]["anchor"][0].as_py() != anchors[-1]:
                table = pa.Table.from_batches(held)
                whole = int(np.searchsorted(table["anchor"].to_numpy(), anchors[-1]))
                yield work_off(table.slice(0, whole))
                held = [b for b in table.slice(whole).to_batches() if b.num_rows]
                size = sum(b["piece"].nbytes for b in held)
            if size > CROWDED:
                crowded = anchors[-1]
                for part in held:
                    yield unsolved(part)
                held, size = [], 0
        if held:
            yield work_off(pa.Table.from_batches(held))
    return run


def _pieces(docs: DataFrame, length: int, passages: bool) -> DataFrame:
    """The stored pieces of all texts around anchors that other texts have too."""
    known = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs.select("text"), length))
    pieces = docs.mapInArrow(_fragments(known, length, passages), SPLIT_SCHEMA)
    return stored(pieces.withColumns({"piece_hash": F.xxhash64("piece"), "size": F.octet_length("piece")}),
                  "passages" if passages else "fragments")


def _kinds(pieces: DataFrame) -> DataFrame:
    """Every different piece with its first and last document.

    Copies are merged before the shuffle; a piece's rows then meet where its anchor lies.
    """
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pieces.select("anchor", "piece", "id")
            .mapInArrow(_merge_copies, "anchor long, piece binary, first long, latest long")
            .repartition(parts, "anchor")
            .groupBy("anchor", "piece").agg(F.min("first").alias("first"), F.max("latest").alias("latest"))
            .withColumn("piece_hash", F.xxhash64("piece")))


def removed_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """(id, text_hash, low, high): byte ranges to remove, possibly overlapping.

    ``docs`` has columns id (not null), text_hash and text (UTF-8 bytes).
    """
    places = _pieces(docs, length, passages=True)
    kinds = stored(_kinds(places), "different-passages")
    places = places.select("anchor", "piece_hash", "id", "text_hash", "start", "size")
    again = kinds.where("first < latest").select("anchor", "piece_hash", "first")
    whole = (places.join(again, ["anchor", "piece_hash"]).where("first < id")
             .select("id", "text_hash", F.col("start").alias("low"), (F.col("start") + F.col("size")).alias("high")))
    # What a passage's first document shares with earlier ones in other passages.
    inside = _compared_spans(kinds.select(F.col("first").alias("id"), F.col("piece_hash").alias("text_hash"),
                                          F.col("piece").alias("text")), length)
    inside = inside.withColumnRenamed("text_hash", "piece_hash").join(places, ["id", "piece_hash"])
    return whole.union(inside.select("id", "text_hash", F.col("start") + F.col("low"), F.col("start") + F.col("high")))


def _compared_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte ranges to remove like ``removed_spans``, by comparing all fragments."""
    places = _pieces(docs, length, passages=False)
    kinds = _kinds(places)
    compared = stored(kinds.sortWithinPartitions("anchor").mapInArrow(
        _compare(length), "anchor long, piece_hash long, low long, high long, document long, piece binary"), "compared")
    # Under a crowded anchor every string is a group of its own, aggregated like any other key.
    strings = (compared.where("piece is not null")
               .select("anchor", "piece_hash", "document", "piece",
                       F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("low"))
               .withColumn("string", F.substring("piece", F.col("low") + 1, F.lit(length))))
    firsts = strings.groupBy("string").agg(F.min("document").alias("document"))
    compared = compared.where("piece is null").drop("piece").union(strings.drop("document").join(firsts, "string").select(
        "anchor", "piece_hash", F.col("low").cast("long"), (F.col("low") + 1).cast("long"), "document"))
    return (places.drop("piece").join(compared, ["anchor", "piece_hash"]).where(F.col("document") < F.col("id"))
            .select("id", "text_hash", (F.col("start") + F.col("low")).alias("low"),
                    (F.col("start") + F.col("high") + length - 1).alias("high")))


def _merged(lows: list[int], highs: list[int]) -> list[list[int]]:
    spans: list[list[int]] = []
    for low, high in sorted(zip(lows, highs)):
        if spans and low <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], high)
        else:
            spans.append([low, high])
    return spans


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [_merged(low.as_py(), high.as_py()) for low, high in zip(batch["lows"], batch["highs"])]
        ends = [pa.array([[span[end] for span in row] for row in spans], pa.list_(pa.int64())) for end in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["text_hash"], *ends], names=["id", "text_hash", "lows", "highs"])


def _inside_character(text: bytes, at: int) -> bool:
    return at < len(text) and text[at] & 0xC0 == 0x80


def _cut(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, low, high in zip(batch["text"], batch["lows"], batch["highs"]):
            text, kept, at = text.as_py(), [], 0
            spans = list(zip(low.as_py() or [], high.as_py() or []))
            for start, end in spans:
                while whole_characters and _inside_character(text, start):
                    start += 1
                while whole_characters and _inside_character(text, end):
                    end -= 1
                kept.append(text[at:start])
                at = end
            kept.append(text[at:])
            out.append((b"".join(kept), len(spans)))
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in batch.schema.names if c not in ("text", "lows", "highs")],
             pa.array([len(t.as_py()) for t in batch["text"]], pa.int64()),
             pa.array([t for t, _ in out], pa.binary()), pa.array([n for _, n in out], pa.int64())],
            names=[*[c for c in batch.schema.names if c not in ("text", "lows", "highs")], "n_bytes", "kept", "n_spans"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50,
                   whole_characters: bool = False) -> DataFrame:
    """Every document without the passages that earlier documents hold.

    Adds ``n_bytes`` (of the text), ``kept`` (the remaining UTF-8 bytes) and ``n_spans`` (runs
    removed), replacing columns of these names and the text column. A cut can fall inside a
    character, unless ``whole_characters`` keeps the characters at both ends of it. Strings are
    judged on the input texts and never reach across documents; overlaps count. Null texts count as
    empty. Rows that share a key don't remove from each other, and rows with a null key neither
    remove nor lose anything. ``length`` is at least 24.
    """
    others = [c for c in docs.columns if c not in (text, "n_bytes", "kept", "n_spans")]
    rows = docs.select(F.col(key).cast("long").alias("_id"), F.xxhash64(text).alias("_hash"), utf8(text).alias("text"),
                       F.struct(*others).alias("_row"))

    def span_lists() -> DataFrame:
        spans = removed_spans(rows.where("_id is not null").select(
            F.col("_id").alias("id"), F.col("_hash").alias("text_hash"), "text"), length)
        return (spans.groupBy("id", "text_hash")
                .agg(F.collect_list("low").alias("lows"), F.collect_list("high").alias("highs"))
                .mapInArrow(_merge_spans, "id long, text_hash long, lows array<long>, highs array<long>"))

    joined = rows.join(stored_alone(span_lists, "removed-spans"), (F.col("_id") == F.col("id")) & (F.col("_hash") == F.col("text_hash")),
                       "left").select("_row", "text", "lows", "highs")
    schema = joined.select("_row", F.lit(0).cast("long").alias("n_bytes"), F.lit(b"").alias("kept"),
                           F.lit(0).cast("long").alias("n_spans")).schema
    return joined.mapInArrow(lambda batches: _cut(batches, whole_characters), schema).select("_row.*", "n_bytes", "kept", "n_spans")
