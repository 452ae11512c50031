"""A hidden Markov language model: training by Baum-Welch, scoring by the forward recursion.

A latent state (it settles on things like the text's language or style) moves from word to
word and emits each word. Every word has its own probability in every state. Those of the most
frequent words are part of the model that each task holds; those of all other words stay in a
distributed table and are joined to the texts that hold them. The model in memory is therefore
of bounded size, whatever the number of words.

Probabilities cover whole texts: a text is its words and one end token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored, utf8

END = b"\n"  # no word holds white space, so this can't be one
STATES = 8
FREQUENT_WORDS = 131_072  # held in memory
SMOOTHING = 0.1
# Training: rounds over a bounded sample to find a starting point, then over all texts.
SAMPLE_TEXTS, SAMPLE_ROUNDS, ROUNDS = 1_500, 8, 2
# Texts are cut into stretches of this many tokens for training only, to bound its memory.
STRETCH = 2_048
TOKENS_AT_ONCE = 300_000
TEXTS_AT_ONCE = 1_024


@dataclass
class Model:
    """Start, transition and emission probabilities over symbols: the frequent words, then
    one symbol that stands for all other words together."""

    symbols: dict[bytes, int]
    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray  # symbols x states
    common: np.ndarray  # smoothed corpus probability of each symbol
    # A word outside the symbols has per state: expected count * scale + corpus probability * lean.
    scale: np.ndarray | float = 0.0
    lean: np.ndarray | float = 1.0
    mass: float = 1.0  # smoothed number of tokens in the corpus


class _Lanes:
    """Sequences side by side, longest first, stored step by step."""

    def __init__(self, sequences: list[np.ndarray]):
        self.order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        lengths = np.array([len(sequences[i]) for i in self.order])
        self.steps = int(lengths[0])
        self.widths = len(lengths) - np.searchsorted(lengths[::-1], np.arange(self.steps), side="right")
        self.bounds = np.concatenate([[0], np.cumsum(self.widths)])
        lane = np.repeat(np.arange(len(lengths)), lengths)
        step = np.arange(len(lane)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.ids = np.empty(len(lane), np.int32)
        self.ids[self.bounds[step] + lane] = np.concatenate([sequences[i] for i in self.order])

    def slices(self) -> Iterator[tuple[int, int, int]]:
        for step in range(self.steps):
            yield step, self.bounds[step], self.bounds[step + 1]


def log10_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each symbol sequence by the scaled forward recursion."""
    lanes, total = _Lanes(sequences), np.zeros(len(sequences))
    state = np.tile(model.start, (len(sequences), 1))
    for step, low, high in lanes.slices():
        width = high - low
        state = state[:width] if not step else state[:width] @ model.moves
        state = state * model.emissions[lanes.ids[low:high]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:width] += np.log10(scale)
    out = np.empty(len(sequences))
    out[lanes.order] = total
    return out


def expected_counts(model: Model, sequences: list[np.ndarray], into: dict[str, np.ndarray]) -> None:
    """Add the expected starts, moves and emissions of the sequences (forward-backward)."""
    lanes = _Lanes(sequences)
    emitted = model.emissions[lanes.ids]
    forward, scales = np.empty_like(emitted), np.empty(len(emitted))
    state = np.tile(model.start, (len(sequences), 1))
    for step, low, high in lanes.slices():
        state = (state if not step else state[:high - low] @ model.moves) * emitted[low:high]
        scales[low:high] = state.sum(axis=1)
        state /= scales[low:high, None]
        forward[low:high] = state
    occupied = np.empty_like(emitted)
    later = np.ones((0, len(model.start)))  # backward values of the step after, already weighted
    for step in range(lanes.steps - 1, -1, -1):
        low, high = lanes.bounds[step], lanes.bounds[step + 1]
        backward = np.ones((high - low, len(model.start)))
        backward[:len(later)] = later @ model.moves.T
        occupied[low:high] = forward[low:high] * backward
        if len(later):
            into["moves"] += (forward[low:low + len(later)].T @ later) * model.moves
        later = backward * emitted[low:high] / scales[low:high, None]
    into["start"] += occupied[:lanes.bounds[1]].sum(axis=0)
    for s in range(occupied.shape[1]):
        into["emissions"][:, s] += np.bincount(lanes.ids, occupied[:, s], len(model.emissions))


def _groups(sequences: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Lists of about ``TOKENS_AT_ONCE`` tokens."""
    held, size = [], 0
    for sequence in sequences:
        held.append(sequence)
        size += len(sequence)
        if size >= TOKENS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all tokens of column ``text`` (UTF-8 bytes), ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text.as_py().lower().split())
            counts[END] += batch.num_rows
            if len(counts) > 1_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values())],
                                                 names=["word", "n"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _encode(rows: DataFrame, symbols: dict[bytes, int]) -> DataFrame:
    """(id, trained, ids, words): each text's symbols, and its distinct words that have none.
    These are numbered per text, after the symbols."""
    shared = rows.sparkSession.sparkContext.broadcast(symbols)  # bounded by FREQUENT_WORDS
    schema = rows.select("id", "trained", F.lit(b"").alias("ids"), F.array(F.lit(b"")).alias("words")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, size = shared.value.get, len(shared.value) + 1
        for batch in batches:
            ids, words = [], []
            for text in batch["text"]:
                own: dict[bytes, int] = {}
                tokens = text.as_py().lower().split()
                tokens.append(END)
                found = [find(w, -1) for w in tokens]
                if -1 in found:
                    found = [i if i >= 0 else own.setdefault(w, size + len(own)) for i, w in zip(found, tokens)]
                ids.append(np.array(found, np.int32).tobytes())
                words.append(list(own))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["trained"], pa.array(ids, pa.binary()),
                                              pa.array(words, pa.list_(pa.binary()))], names=schema.names)

    return stored(rows.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "encoded")


def _with_found(rows: DataFrame, words: DataFrame | None) -> DataFrame:
    """Add ``found``: what table ``words`` (word, n, states) says about each text's ``words``."""
    if words is None:
        return rows.withColumn("found", F.lit(None).cast("array<struct<place:int,n:bigint,states:array<double>>>"))
    found = (rows.select("row", F.posexplode("words").alias("place", "word")).join(words, "word")
             .groupBy("row").agg(F.collect_list(F.struct("place", "n", "states")).alias("found")))
    return rows.join(found, "row", "left")


def _open(model: Model, whole: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Model, list[np.ndarray], np.ndarray]]:
    """Slices of the texts, each with the model extended by the slice's other words, the texts
    as symbols of that model, and the corpus counts of the added words."""
    size, states = model.emissions.shape
    for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
        batch = whole.slice(at, TEXTS_AT_ONCE)
        lengths = pc.list_value_length(batch["words"]).to_numpy()
        starts = np.cumsum(lengths) - lengths
        counts, expected = np.zeros(lengths.sum(), np.int64), np.zeros((lengths.sum(), states))
        place, n, by_state = batch["found"].flatten().flatten()
        where = place.to_numpy() + np.repeat(starts, pc.list_value_length(batch["found"]).fill_null(0).to_numpy())
        counts[where], expected[where] = n.to_numpy(), by_state.flatten().to_numpy().reshape(-1, states)
        common = (counts + SMOOTHING) / model.mass
        extended = replace(model, emissions=np.concatenate(
            [model.emissions, expected * model.scale + common[:, None] * model.lean]),
            common=np.concatenate([model.common, common]))
        sequences = [np.frombuffer(ids.as_py(), np.int32) for ids in batch["ids"]]
        yield batch, extended, [np.where(ids < size, ids, ids + start).astype(np.int32)
                                for ids, start in zip(sequences, starts)], counts


def _one_round(rows: DataFrame, model: Model, backoff: float | None = None) -> tuple[Model, DataFrame | None]:
    """One Baum-Welch step: the next model and (word, n, states), the expected counts per state
    of all words outside it. The latter back off to corpus frequencies with the given share of
    their probability; without one, they go by these alone and their counts aren't kept."""
    keep_words = backoff is not None
    size, states = model.emissions.shape
    shared = rows.sparkSession.sparkContext.broadcast(model)  # bounded by FREQUENT_WORDS
    columns = [f"s{i}" for i in range(states)]
    names = ["part", "word", "n", *columns]

    def packed(parts: pa.Array, words: pa.Array, n: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([parts, words, pa.array(n, pa.int64()),
                                           *(pa.array(np.ascontiguousarray(c)) for c in counts.T)], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        totals = {"start": np.zeros(states), "moves": np.zeros((states, states))}
        emissions = np.zeros((size, states))
        for whole in batches:
            for batch, extended, texts, _ in _open(own, whole):
                totals["emissions"] = np.zeros_like(extended.emissions)
                for group in _groups(ids[at:at + STRETCH] for ids in texts for at in range(0, len(ids), STRETCH)):
                    expected_counts(extended, group, totals)
                others = totals["emissions"][size:]
                emissions += totals["emissions"][:size]
                emissions[-1] += others.sum(axis=0)
                if keep_words and len(others):
                    n = np.bincount(np.concatenate(texts), minlength=size + len(others))[size:]
                    yield packed(pa.nulls(len(n), pa.int32()), batch["words"].flatten(), n, others)
        # The model's own counts: starts, moves from each state, then the symbols.
        every = np.concatenate([totals["start"][None], totals["moves"], emissions])
        some = np.flatnonzero(every.any(axis=1))
        yield packed(pa.array(some, pa.int32()), pa.nulls(len(some), pa.binary()), np.zeros(len(some)), every[some])

    schema = "part int, word binary, n long, " + ", ".join(f"{c} double" for c in columns)
    summed = (rows.mapInArrow(count, schema).groupBy("part", "word")
              .agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]))
    if keep_words:
        summed = stored(summed, "expected-counts")
    table = summed.where("part is not null").select("part", *columns).toArrow()
    every = np.zeros((1 + states + size, states))
    every[table["part"].to_numpy()] = np.stack([table[c].to_numpy() for c in columns], axis=1)
    start, moves, emissions = every[0] + 0.1, every[1:1 + states] + 0.1, every[1 + states:]
    # Every state leans on the corpus probabilities, so none rules a word out.
    weight = 1 + 0.002 * emissions.sum(axis=0)
    others = emissions[-1]
    emissions = (emissions + weight * model.common[:, None]) / (emissions.sum(axis=0) + weight)
    # The probability of all other words together is shared among them.
    by_count = np.where(others > 0, 1 - backoff if keep_words else 0.0, 0.0)
    scale = emissions[-1] * by_count / np.where(others > 0, others, 1)
    lean = emissions[-1] * (1 - by_count) / model.common[-1]
    model = replace(model, start=start / start.sum(), moves=moves / moves.sum(axis=1, keepdims=True),
                    emissions=emissions, scale=scale, lean=lean)
    words = summed.where("word is not null").select("word", "n", F.array(*columns).alias("states"))
    return model, words if keep_words else None


def score(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows where ``usable`` holds and score every row.

    Returns one row per input row: the key, ``trained`` (the value of ``usable``), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word frequencies) and ``score`` (under the hidden Markov model). Words are
    runs without white space with A-Z lower-cased. A null text counts as empty and is a single
    end token. Without training texts every token is unknown and both scores treat all words
    alike. Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(usable, F.lit(False)).alias("trained"),
                       utf8(text).alias("text"))
    texts = rows.where("trained").select("id", "text")
    counts = stored(word_counts(texts.select("text")).where("n > 0"), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    mass = total + SMOOTHING * (distinct + 1)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().to_pydict()
    symbols = {word: i for i, word in enumerate(top["word"])}
    frequent = (np.array(top["n"], float) + SMOOTHING) / mass
    others = max(1 - frequent.sum(), SMOOTHING / mass)  # of all words that aren't frequent

    rng = np.random.default_rng(0)
    common = np.append(frequent, others)
    emissions = common[:, None] * rng.gamma(2.0, size=(len(common), STATES))
    moves = np.full((STATES, STATES), 0.02 / (STATES - 1)) + (0.98 - 0.02 / (STATES - 1)) * np.eye(STATES)
    emissions /= emissions.sum(axis=0)
    model = Model(symbols, np.full(STATES, 1 / STATES), moves, emissions, common,
                  lean=emissions[-1] / others, mass=mass)
    encoded, words = _encode(rows, symbols), None
    if total:
        used = encoded.where("trained")
        picked = used.select("row", F.xxhash64("id").alias("h")).orderBy("h", "row").limit(SAMPLE_TEXTS).select("row")
        sample = stored(_with_found(used.join(F.broadcast(picked), "row", "left_semi"), None).repartition(6), "sample")
        for _ in range(SAMPLE_ROUNDS):
            model = _one_round(sample, model)[0]
        # The more of the other words are new ones, the less their counts say about further texts.
        kinds, tokens = distinct - len(symbols), total - sum(top["n"])
        for _ in range(ROUNDS):
            model, words = _one_round(_with_found(used, words), model, kinds / max(1, kinds + tokens))

    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = encoded.select("id", "trained", F.lit(0).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                            F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for whole in batches:
            for batch, extended, texts, counts in _open(own, whole):
                base = np.log10(extended.common)
                known = np.concatenate([np.full(len(own.common), total > 0), counts > 0])
                scores = np.concatenate([log10_likelihoods(extended, group) for group in _groups(texts)])
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["trained"], pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([known[t].sum() for t in texts], pa.int64()),
                     pa.array([base[t].sum() for t in texts], pa.float64()), pa.array(scores)], names=schema.names)

    return (_with_found(encoded, words).mapInArrow(run, schema)
            .select(F.col("id").alias(key), "trained", "n_tokens", "n_known",
                    F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score"))
