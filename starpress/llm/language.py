"""Language identification with a blended-spectrum string kernel.

Two texts are alike to the degree that they hold the same n-grams of one to three bytes,
each counted once: k(x, y) = |G(x) & G(y)| / sqrt(|G(x)| |G(y)|). The kernel is approximated
by its values against a few hundred landmark texts (Nystroem), and one ridge regression per
language separates it from the rest. Because the kernel is a product of n-gram indicator
vectors, the trained model folds into one weight per n-gram and language, and a batch of
texts is scored as a sparse indicator matrix times that weight matrix.

The scores compare the languages with each other. Whether a text is in any of them at all is
judged apart, by how many landmarks of the winning language hold the text's n-grams on average.
The limit comes from labelled texts that are no landmarks themselves, or are left out in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starpress.operators.topk import top_k_per_group

from .common import utf8

# N-grams are hashed into this many features.
FEATURES = 1 << 16
UNKNOWN = "und"
# Bounds of the training sample: labelled texts per language, landmarks per language, languages.
TEXTS_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 48
MOST_LANGUAGES = 400
RIDGE = 0.1
# A text may be this many standard errors less usual than nearly all texts of its language.
LEEWAY = 4.0


def ngrams(text: bytes) -> np.ndarray:
    """Distinct hashed n-grams (n = 1, 2, 3) of the lower-cased bytes."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    pairs = (b[:-1] << 8) | b[1:]
    triples = (pairs[:-1] << 8) | b[2:]
    codes = np.concatenate([b, pairs + 0x1000000, triples + 0x2000000])
    codes = (codes * np.uint32(2654435761)) >> np.uint32(16)
    last = np.empty(FEATURES, np.int32)
    order = np.arange(len(codes), dtype=np.int32)
    last[codes] = order
    return codes[last[codes] == order]


@dataclass
class LanguageModel:
    """One weight per n-gram and language, and one offset per language."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    usual: np.ndarray  # per n-gram and language: share of the landmarks that hold it
    limits: np.ndarray  # per language: least mean share in a long text

    def known(self, found: np.ndarray, language: int) -> bool:
        """Whether the n-grams are as usual as in texts of the language. Few n-grams prove little."""
        shares = self.usual[found, language]
        return bool(shares.mean() + LEEWAY * shares.std() / np.sqrt(len(found)) >= self.limits[language])

    def scores(self, found: list[np.ndarray]) -> np.ndarray:
        """Texts (as n-grams) x languages: about 1 for the text's own language and -1 for others."""
        sizes = np.array([len(x) for x in found])
        out = np.tile(self.offsets, (len(found), 1))
        full = np.flatnonzero(sizes)
        if len(full):
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            sums = np.add.reduceat(self.weights[np.concatenate([found[i] for i in full])], starts, axis=0)
            out[full] += sums / np.sqrt(sizes[full])[:, None]
        return out


def _indicators(sets: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(sets), FEATURES), np.float32)
    for row, features in enumerate(sets):
        out[row, features] = 1 / np.sqrt(max(1, len(features)))
    return out


def _usual(labels: np.ndarray, names: list[str], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``usual`` and ``limits`` of the model."""
    usual, limits = np.zeros((FEATURES, len(names)), np.float32), np.zeros(len(names))
    for column, name in enumerate(names):
        rows = np.flatnonzero(labels == name)
        marks = rows[:LANDMARKS_PER_LANGUAGE]
        holding = np.bincount(np.concatenate([sets[i] for i in marks]), minlength=FEATURES)
        usual[:, column] = holding / len(marks)
        if len(marks) > 1:  # a single text has nothing to be compared with
            means = [((holding[sets[i]] - 1) / (len(marks) - 1)).mean() for i in marks]
            means += [usual[sets[i], column].mean() for i in rows[len(marks):]]
            low, middle = np.quantile(means, [0.02, 0.5])
            limits[column] = low - (middle - low) / 2
    return usual, limits


def fit(languages: list[str], sets: list[np.ndarray]) -> LanguageModel:
    """Kernel ridge regression on landmarks, one language against the rest."""
    names = sorted(set(languages))
    if not names:
        none = np.zeros((FEATURES, 0), np.float32)
        return LanguageModel([], none, np.zeros(0), none, np.zeros(0))
    labels, marks = np.array(languages), []
    for name in names:
        marks += list(np.flatnonzero(labels == name)[:LANDMARKS_PER_LANGUAGE])
    landmarks = _indicators([sets[i] for i in marks])
    kernel = np.concatenate([_indicators(sets[at:at + 64]) @ landmarks.T for at in range(0, len(sets), 64)])
    values, vectors = np.linalg.eigh((kernel[marks]).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    project = vectors[:, keep] / np.sqrt(values[keep])
    mapped = kernel @ project
    targets = np.where(labels[:, None] == np.array(names), 1.0, -1.0)
    # Every language weighs the same, however many texts it has in the sample.
    share = np.array([1 / (labels == x).sum() for x in labels])
    share /= share.sum()
    centre, middle = share @ mapped, share @ targets
    x, y = (mapped - centre) * np.sqrt(share)[:, None], (targets - middle) * np.sqrt(share)[:, None]
    solved = np.linalg.solve(x.T @ x + RIDGE / len(sets) * np.eye(x.shape[1]), x.T @ y)
    return LanguageModel(names, (landmarks.T @ (project @ solved)).astype(np.float32),
                         middle - centre @ solved, *_usual(labels, names, sets))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [ngrams(text.as_py()).astype(np.int32) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(sets, pa.list_(pa.int32()))],
                                         names=["lang", "features"])


def train(docs: DataFrame, usable: Column, key: str = "doc_id", text: str = "text",
          lang: str = "lang") -> LanguageModel:
    """Learn from a bounded sample of the rows where ``usable`` holds.

    The sample takes ``TEXTS_PER_LANGUAGE`` whole texts of each language, those with the
    smallest hash of their key, so it doesn't depend on the order or layout of the table.
    Texts without a letter and rows without a language are not used.
    """
    rows = (docs.where(usable & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
            .select(F.col(lang).alias("lang"), F.col(key).alias("id"), F.col(text).alias("text")))
    order = [F.xxhash64("id"), F.col("id")]
    picked = top_k_per_group(rows.select("lang", "id"), ["lang"], order, TEXTS_PER_LANGUAGE, ["id"])
    picked = picked.select("id").distinct().orderBy(*order).limit(TEXTS_PER_LANGUAGE * MOST_LANGUAGES)
    sample = (rows.join(F.broadcast(picked), "id", "left_semi").select("id", "lang", utf8("text").alias("text"))
              .mapInArrow(_sets, "lang string, features array<int>").toArrow())
    table = sample.to_pydict() if sample.num_rows else {"lang": [], "features": []}
    order = sorted(range(len(table["lang"])), key=lambda i: (table["lang"][i], table["features"][i]))
    return fit([table["lang"][i] for i in order], [np.array(table["features"][i]) for i in order])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_known``, from the text alone.

    ``lang_known`` is false where the text is unlike the texts of every learned language.

    Null texts and texts without a letter get ``und``, score 0 and false, as does every text when
    the model has learned no language. Existing columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_known", "_lettered")]
    rows = docs.select(*kept, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_lettered"))
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"),
                         F.lit(False).alias("lang_known")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by FEATURES x MOST_LANGUAGES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                names, best, sure = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
                rows = np.flatnonzero(batch["_lettered"].to_numpy(zero_copy_only=False))
                if len(rows) and known.languages:
                    found = [ngrams(t.as_py().encode()) for t in batch[text].take(pa.array(rows))]
                    scores = known.scores(found)
                    best[rows] = np.clip((scores.max(axis=1) + 1) / 2, 0, 1)
                    for row, grams, winner in zip(rows, found, scores.argmax(axis=1)):
                        names[row], sure[row] = known.languages[winner], known.known(grams, winner)
                yield pa.RecordBatch.from_arrays(
                    [*[batch[c] for c in kept], pa.array(names), pa.array(best), pa.array(sure)],
                    names=[*kept, "lang_pred", "lang_score", "lang_known"])

    return rows.mapInArrow(run, schema)
