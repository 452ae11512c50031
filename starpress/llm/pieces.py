"""Sampled subword segmentation over a SentencePiece vocabulary, and lossless decoding.

A text is cut at its blanks; a blank belongs to the unit it precedes. All ways to build a unit
from vocabulary pieces form a lattice. Forward filtering sums the weights of all paths to
each position; backward sampling then walks from the unit's end to its start and picks each
piece in proportion to the weight of the paths through it, which draws a segmentation with
exactly its probability. The random numbers depend on the row's key, the unit's position and
the step alone, so a row is segmented the same way on every run and in every batch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a blank
LITERAL_SPACE = "\ud800"  # stands for that character where a text itself holds it; no valid text has it
CHARACTERS_AT_ONCE = 1_700_000
TABLE_BITS = 20
_PRIME = np.uint64(0x100000001B3)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class PieceVocabulary:
    """Pieces of a SentencePiece model as arrays for lattice search.

    A merge-based model ranks its pieces and has no probabilities. A piece's weight is
    1 / (rank + 10) to the power ``sharpness``: common pieces are likelier, and a higher
    sharpness gives fewer and longer pieces. Characters without a piece become their UTF-8
    bytes.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.octets: list[bytes] = []
        self.byte_ids = np.full(256, model.unk_id(), np.int32)
        entries: dict[int, tuple[int, float]] = {}
        prefixes = set()
        self.longest = 1
        for piece in range(model.get_piece_size()):
            text = model.id_to_piece(piece)
            if model.is_byte(piece):
                value = int(text[3:5], 16)
                self.byte_ids[value] = piece
                self.octets.append(bytes([value]))
                continue
            if model.is_control(piece) or model.is_unknown(piece) or SPACE in text[1:]:
                self.octets.append(text.replace(SPACE, " ").encode() if SPACE in text else b"")
                continue
            self.octets.append(text.replace(SPACE, " ").encode())
            hashes = _prefix_hashes(text)
            entries[hashes[-1]] = (piece, (max(0.0, -model.get_score(piece)) + 10) ** -sharpness)
            prefixes.update(hashes)
            self.longest = max(self.longest, len(text))
        self.prefixes = np.array(sorted(prefixes), np.uint64)
        self.ids = np.full(len(self.prefixes), -1, np.int32)
        self.weights = np.zeros(len(self.prefixes))
        for value, (piece, weight) in entries.items():
            at = np.searchsorted(self.prefixes, np.uint64(value))
            self.ids[at], self.weights[at] = piece, weight
        self.byte_weight = float(self.weights[self.ids >= 0].min())
        self._build_table()

    def _build_table(self) -> None:
        """Two tables from hash to prefix. The second holds those that lost their place in the first."""
        every = np.arange(len(self.prefixes), dtype=np.int32)
        self.table = np.zeros(1 << TABLE_BITS, np.int32)
        slots = _slots(self.prefixes, _FACTOR)
        self.table[slots] = every
        lost = every[self.table[slots] != every]
        for turn in count(2):
            self.second_factor = np.uint64(pow(int(_FACTOR), turn, 1 << 64))
            self.second = np.zeros(1 << TABLE_BITS, np.int32)
            slots = _slots(self.prefixes[lost], self.second_factor)
            self.second[slots] = lost
            if (self.second[slots] == lost).all():
                return

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are prefixes of pieces, and their places in ``prefixes``."""
        at = self.table[_slots(hashes, _FACTOR)]
        other = np.flatnonzero(self.prefixes[at] != hashes)
        at[other] = self.second[_slots(hashes[other], self.second_factor)]
        known = np.flatnonzero(self.prefixes[at] == hashes)
        return known, at[known]

    def decode(self, ids: list[int]) -> str:
        """The text that was segmented."""
        octets = self.octets
        return b"".join([octets[i] for i in ids])[1:].decode()


def _slots(hashes: np.ndarray, factor: np.uint64) -> np.ndarray:
    return ((hashes * factor) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _prefix_hashes(text: str) -> list[int]:
    value, out = 0, []
    for char in text:
        value = (value * int(_PRIME) + ord(char) + 1) % (1 << 64)
        out.append(value)
    return out


def _uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) from 64-bit seeds and a step (the SplitMix64 finalizer)."""
    x = seeds + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(12)).astype(np.float64) / (1 << 52)


class _Lattices:
    """The lattices of distinct units, side by side in common arrays.

    Node numbers run through all units; a unit of n characters has n + 1 nodes.
    """

    def __init__(self, units: list[str], vocabulary: PieceVocabulary):
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        unit_of = np.repeat(np.arange(len(units)), lengths)
        left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))  # characters to the unit's end
        self.first = starts + np.arange(len(units))
        self.last = self.first + lengths
        node = (np.arange(len(codes)) + unit_of).astype(np.int32)

        begins, ends, ranks, pieces, weights = [], [], [], [], []
        incoming = np.zeros(len(codes) + len(units), np.int32)  # edges that end at each node

        def add(start: np.ndarray, size: int, piece: np.ndarray, weight: np.ndarray | float) -> None:
            end = start + size  # no two edges of one call end at the same node
            begins.append(start)
            ends.append(end)
            ranks.append(incoming[end])
            incoming[end] += 1
            pieces.append(piece)
            weights.append(np.broadcast_to(weight, len(start)))

        alive, value = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        single = np.zeros(len(codes), bool)
        for size in range(1, vocabulary.longest + 1):
            fits = left[alive] >= size
            alive, value = alive[fits], value[fits]
            value = value * _PRIME + codes[alive + size - 1] + np.uint64(1)
            known, at = vocabulary.find(value)
            alive, value = alive[known], value[known]
            found = vocabulary.ids[at] >= 0
            if size == 1:
                single[alive[found]] = True
            add(node[alive[found]], size, vocabulary.ids[at[found]], vocabulary.weights[at[found]])
        other = np.flatnonzero(~single)  # piece -1-c is character c written as bytes
        add(node[other], 1, -1 - codes[other].astype(np.int32), vocabulary.byte_weight)

        # Edges lie by the node they end at, shorter ones first.
        after = np.cumsum(incoming)
        end = np.repeat(np.arange(len(incoming), dtype=np.int32), incoming)
        begin, piece, weight = np.empty(len(end), np.int32), np.empty(len(end), np.int32), np.empty(len(end))
        for start, to, rank, found, share in zip(begins, ends, ranks, pieces, weights):
            place = after[to] - incoming[to] + rank
            begin[place], piece[place], weight[place] = start, found, share
        for held in (begins, ends, ranks, pieces, weights):
            held.clear()  # the sums below need the memory
        # Forward filtering, one distance from the unit's start after the other.
        offset = np.zeros(len(codes) + len(units), np.int32)
        offset[node + 1] = np.arange(len(codes)) - np.repeat(starts, lengths) + 1
        level = offset[end]
        # Small integers are sorted by radix, in linear time.
        by_level = np.argsort(level.astype(np.uint16) if lengths.max(initial=0) < 1 << 16 else level, kind="stable")
        bounds = np.searchsorted(level[by_level], np.arange(1, lengths.max(initial=0) + 2))
        total = np.zeros(len(offset))
        through = np.zeros(len(begin))
        # The logarithm of all paths to a node. Sums are taken relative to the node before, which
        # keeps them in range in a unit of any length.
        size = np.zeros(len(offset))
        for low, high in zip(bounds[:-1], bounds[1:]):
            edges = by_level[low:high]
            to = end[edges]
            through[edges] = parts = weight[edges] * np.exp(size[begin[edges]] - size[to - 1])
            nodes = to[np.flatnonzero(np.append(True, to[1:] != to[:-1]))]
            np.add.at(total, to, parts)
            size[nodes] = size[nodes - 1] + np.log(total[nodes])
        # For backward sampling: each node's choices end at node + cumulated probability.
        running = np.cumsum(through / total[end])
        is_last = np.append(end[1:] != end[:-1], True) if len(end) else np.zeros(0, bool)
        before = np.concatenate([[0.0], running[is_last]])[np.cumsum(is_last) - is_last]
        self.choices = np.where(is_last, end + 1.0, end + np.minimum(running - before, 1 - 1e-9))
        self.choices = np.maximum.accumulate(self.choices) if len(end) else self.choices
        self.begin, self.piece = begin, piece
        self.last_edge = after - 1
        self.floor = np.concatenate([[-1.0], self.choices[:-1]])  # where each edge's share begins

    def sample(self, units: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation of each listed unit: all edges in text order, and edges per unit."""
        at, goal, active = self.last[units], self.first[units], np.arange(len(units))
        steps, counts, step = [], np.zeros(len(units), np.int64), 0
        while len(active):
            drawn, edge = at + _uniform(seeds[active], step), self.last_edge[at]
            high = np.flatnonzero(self.floor[edge] > drawn)
            while len(high):  # the longest piece is the likeliest, so few go on
                edge[high] -= 1
                high = high[self.floor[edge[high]] > drawn[high]]
            steps.append((active, edge))
            counts[active] += 1
            at = self.begin[edge]
            more = at != goal[active]
            active, at, step = active[more], at[more], step + 1
        out, end = np.zeros(counts.sum(), np.int64), np.cumsum(counts)
        for step, (rows, edge) in enumerate(steps):
            out[end[rows] - 1 - step] = edge
        return out, counts


def _units(text: str) -> list[str]:
    return [SPACE + part for part in text.replace(SPACE, LITERAL_SPACE).split(" ")]


def _with_bytes(pieces: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Replace every character without a piece by its bytes; also gives the ids per entry."""
    sizes = np.ones(len(pieces), np.int64)
    raw = np.flatnonzero(pieces < 0)
    if not len(raw):
        return pieces, sizes
    codes, which = np.unique(-pieces[raw] - 1, return_inverse=True)
    octets = [(SPACE if code == ord(LITERAL_SPACE) else chr(code)).encode() for code in codes]
    sizes[raw] = np.array([len(o) for o in octets])[which]
    out, starts = np.repeat(pieces, sizes), np.cumsum(sizes) - sizes
    for k in range(4):
        value = np.array([o[k] if len(o) > k else 0 for o in octets])[which]
        there = sizes[raw] > k
        out[starts[raw[there]] + k] = vocabulary.byte_ids[value[there]]
    return out, sizes


def segment(texts: list[str], seeds: np.ndarray, vocabulary: PieceVocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts in a row, and the number of ids of each text.

    ``seeds`` has one unsigned 64-bit number per text.
    """
    totals, parts = np.zeros(len(texts), np.int64), []
    waiting: list[tuple[int, int, list[str]]] = []  # text, position of its first unit, units

    def work_off() -> None:
        counts = np.array([len(units) for _, _, units in waiting])
        together = list(chain.from_iterable(us for _, _, us in waiting))
        numbers = defaultdict(count().__next__)
        units = np.fromiter(map(numbers.__getitem__, together), np.int64, len(together))
        rows = np.repeat([row for row, _, _ in waiting], counts)
        position = np.concatenate([np.arange(at, at + len(us), dtype=np.uint64) for _, at, us in waiting])
        mixed = (seeds[rows] ^ (position * np.uint64(0xD6E8FEB86659FD93))) * np.uint64(0xFF51AFD7ED558CCD)
        lattices = _Lattices(list(numbers), vocabulary)
        edges, per_unit = lattices.sample(units, mixed ^ (mixed >> np.uint64(32)))
        ids, sizes = _with_bytes(lattices.piece[edges], vocabulary)
        np.add.at(totals, np.repeat(rows, per_unit), sizes)
        parts.append(ids.astype(np.int32))
        waiting.clear()

    held = 0
    for row, text in enumerate(texts):
        units = _units(text)
        share = (len(text) + 1) / len(units)  # characters per unit
        step = max(1, int(CHARACTERS_AT_ONCE / share))
        for at in range(0, len(units), step):
            waiting.append((row, at, units[at:at + step]))
            held += len(waiting[-1][2]) * share
            if held >= CHARACTERS_AT_ONCE:
                work_off()
                held = 0
    if waiting:
        work_off()
    return np.concatenate([np.zeros(0, np.int32), *parts]), totals


def encode(docs: DataFrame, vocabulary: PieceVocabulary, key: str = "doc_id", text: str = "text",
           seed: int = 0, to: str = "pieces") -> DataFrame:
    """Add column ``to``: the ids of a sampled segmentation of the text.

    The sample depends on the seed, the row's key and the text only, so rows equal in both
    get equal pieces. A null text gets null, an empty text the single piece of a blank. An
    existing column ``to`` is replaced.
    """
    kept = [c for c in docs.columns if c != to]
    rows = docs.select(*kept, F.xxhash64(F.lit(seed), key).alias("_seed"), F.col(text).alias("_text"))
    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias(to)).schema
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one entry per piece

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                texts = batch["_text"].to_pylist()
                seeds = batch["_seed"].to_numpy(zero_copy_only=False).view(np.uint64)
                given = np.array([t is not None for t in texts])
                ids, totals = segment([t for t in texts if t is not None], seeds[given], shared.value)
                lengths = np.zeros(len(texts), np.int64)
                lengths[given] = totals
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=pa.array(~given))
                yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], lists], names=[*kept, to])

    return rows.mapInArrow(run, schema)


def decode(rows: DataFrame, vocabulary: PieceVocabulary, pieces: str = "pieces", to: str = "text") -> DataFrame:
    """Add column ``to``: the text that ``encode`` segmented (null pieces: null)."""
    kept = [c for c in rows.columns if c != to]
    schema = rows.select(*kept, F.lit(None).cast("string").alias(to)).schema
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        octets = pa.array(shared.value.octets, pa.large_binary())
        for batch in (whole.slice(at, 1024) for whole in batches for at in range(0, whole.num_rows, 1024)):
            lists = batch[pieces]
            taken = octets.take(lists.flatten())  # their bytes lie one after the other
            ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False))
            cuts = np.frombuffer(taken.buffers()[1], np.int64)[np.concatenate([[0], ends]).astype(np.int64)]
            texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(cuts), taken.buffers()[2]])
            texts = pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1)  # without the leading blank
            texts = pc.if_else(lists.is_null(), None, texts).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], texts], names=[*kept, to])

    return rows.mapInArrow(run, schema)
