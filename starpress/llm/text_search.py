"""Exact BM25 top-k search over an inverted index.

Every task turns the documents it reads into index shards, each with an inverted index of a
bounded number of words. Document frequencies and lengths are summed over all shards, so a
document scores the same wherever it lies. In a shard, postings are cut into blocks of
neighbouring documents and each block keeps its largest score per term. The sum of a query's
block maxima bounds every document of the block; blocks are scored from the highest bound
down until no bound reaches the k-th best score. A task takes bundles of queries through its
shards one by one, and keeps their k-th best scores. The tasks' answers are merged by score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starpress.session import scratch_path, settings, shuffles_dropped

from .common import WORD, stored

K1, B = 1.2, 0.75
SHARD_WORDS = 2_000_000   # words in a shard; bounds a task's memory
QUERY_TERMS = 500_000     # query terms that are answered together
INDEX_PARTS = 16          # parts of the index that find their own k best; bounds the rows to merge
BLOCK = 128               # documents that share a score bound
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc_key: str = "doc_id",
           query_key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: query_id, rank (from 1), doc_id and score.

    Words are separated by white space, and A-Z count as a-z. A query is a whole text; a word
    it repeats counts as often as it stands there. Equal scores rank by document key. Only
    documents that share a word with the query are returned, so a null or empty query or
    document never is. Repeated query rows are answered once; different texts under one key
    are answered separately. Repeated document rows are all ranked. Other columns are ignored.
    """
    doc_type = docs.schema[doc_key].dataType
    index = _index(docs.select(F.col(doc_key).alias("doc_id"), F.col(text).alias("text")))
    terms = (index.select(F.explode(F.arrays_zip("terms", "doc_counts")).alias("t"))
             .groupBy(F.col("t.terms").alias("term")).agg(F.sum("t.doc_counts").alias("df")))
    n_docs, n_words = (int(x or 0) for x in index.agg(F.sum(F.size("doc_ids")), F.sum("n_words")).first())

    weighted = _weights(queries.select(F.col(query_key).alias("query_id"), F.col(text).alias("text")), terms, n_docs)
    bundle = T.StructType([T.StructField("bundle", T.LongType()), T.StructField("asked", T.ArrayType(weighted.schema))])
    bundles = _one_row_per_file(weighted.mapInArrow(partial(_bundle, most_terms=QUERY_TERMS), bundle), "search-queries")

    found = T.StructType([weighted.schema["query_id"], weighted.schema["text_hash"],
                          T.StructField("doc_id", doc_type), T.StructField("score", T.DoubleType())])
    search_shards = partial(_search, mean_words=max(n_words / max(n_docs, 1), 1.0), k=k)
    # Every task reads its part of both stored tables, so no query is copied to a shuffle per shard.
    pairs = index.coalesce(INDEX_PARTS).hint("shuffle_replicate_nl").crossJoin(bundles)
    order = Window.partitionBy("query_id", "text_hash").orderBy(F.desc("score"), "doc_id")
    best = (pairs.mapInArrow(search_shards, found).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score"))
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):  # one shard in memory
        return stored(best, "search-results")


def _weights(queries: DataFrame, terms: DataFrame, n_docs: int) -> DataFrame:
    """One row per query: its terms in ascending order, and each one's weight."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({WORD})"), F.lit(1))
    rarity = F.log(1 + (F.lit(n_docs) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return (queries.where(F.col("text").isNotNull()).distinct()
            .select("query_id", F.xxhash64("text").alias("text_hash"), F.explode(words).alias("word"))
            .groupBy("query_id", "text_hash", F.xxhash64("word").alias("term")).count()
            .join(terms, "term")
            .groupBy("query_id", "text_hash")
            .agg(F.array_sort(F.collect_list(F.struct("term", (F.col("count") * rarity).alias("weight")))).alias("t"))
            .select("query_id", "text_hash", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))


# --- index ---------------------------------------------------------------------------------

def _index(docs: DataFrame) -> DataFrame:
    """The stored index: one row per shard, one file each, so that no reader holds two."""
    schema = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema["doc_id"].dataType)),
        T.StructField("terms", T.ArrayType(T.LongType())), T.StructField("doc_counts", T.ArrayType(T.IntegerType())),
        T.StructField("lengths", T.BinaryType()), T.StructField("docs", T.BinaryType()),
        T.StructField("counts", T.BinaryType())])
    return _one_row_per_file(docs.mapInArrow(partial(_build_shards, shard_words=SHARD_WORDS), schema), "search-index")


def _one_row_per_file(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bundle(batches: Iterable[pa.RecordBatch], most_terms: int) -> Iterator[pa.RecordBatch]:
    """Queries in rows of about ``most_terms`` terms, each row a list of queries."""
    first, made = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        ends = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy())
        cuts = [0, *np.flatnonzero(np.diff(ends // most_terms)) + 1, len(ends)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield pa.RecordBatch.from_pydict({"bundle": [first + made], "asked": _one_list(
                    pa.concat_arrays([batch.slice(start, end - start).to_struct_array()]))})
                made += 1


def _build_shards(batches: Iterable[pa.RecordBatch], shard_words: int) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    made = 0
    vocabulary, keys, words, n_words = _numbering(), [], [], 0
    for batch in batches:
        for key, text in zip(batch["doc_id"], batch["text"]):
            tokens = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            keys.append(key)
            words.append(np.fromiter(map(vocabulary.__getitem__, tokens), np.int32, len(tokens)))
            n_words += len(tokens)
            if n_words >= shard_words:
                yield _shard(first + made, vocabulary, pa.array([k.as_py() for k in keys], batch["doc_id"].type), words)
                made += 1
                vocabulary, keys, words, n_words = _numbering(), [], [], 0
    if keys:
        yield _shard(first + made, vocabulary, pa.array([k.as_py() for k in keys], keys[0].type), words)


def _numbering() -> defaultdict:
    """A mapping that numbers words as they are looked up."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _shard(number: int, vocabulary: dict, keys: pa.Array, words: list[np.ndarray]) -> pa.RecordBatch:
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in vocabulary), np.uint64, len(vocabulary)).view(np.int64)
    terms, term_of = np.unique(hashes, return_inverse=True)
    # Documents with the same smallest term lie together: they tend to share language and
    # topic, which keeps the bounds of their block close to their scores.
    smallest = np.array([term_of[w].min() if len(w) else -1 for w in words])
    order = np.argsort(smallest, kind="stable")
    lengths = np.array([len(words[i]) for i in order], np.int32)
    tokens = term_of[np.concatenate([words[i] for i in order])].astype(np.int64)
    postings, counts = np.unique(tokens * len(order) + np.repeat(np.arange(len(order)), lengths), return_counts=True)
    doc_counts = np.bincount(postings // len(order), minlength=len(terms)).astype(np.int32)
    values = {"shard": [number], "n_words": [int(lengths.sum())],
              "doc_ids": _one_list(keys.take(pa.array(order))), "terms": _one_list(pa.array(terms)),
              "doc_counts": _one_list(pa.array(doc_counts)), "lengths": [lengths.tobytes()],
              "docs": [(postings % len(order)).astype(np.int32).tobytes()],
              "counts": [counts.astype(np.int32).tobytes()]}
    return pa.RecordBatch.from_pydict(values)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


# --- search --------------------------------------------------------------------------------

class Shard:
    """A shard's postings with their scores, and the largest score per term and block.

    ``entry_*`` arrays hold one element per term and block that has postings, by term.
    """

    def __init__(self, row: pa.Table, mean_words: float):
        def numbers(name: str) -> np.ndarray:
            return np.frombuffer(row[name][0].as_py(), np.int32)

        self.terms = row["terms"].combine_chunks().flatten().to_numpy()
        doc_counts = row["doc_counts"].combine_chunks().flatten().to_numpy()
        self.docs, counts, lengths = numbers("docs"), numbers("counts"), numbers("lengths")
        self.n_docs = len(lengths)
        self.doc_ids = row["doc_ids"].combine_chunks().flatten()
        self.place = np.empty(self.n_docs, np.int64)  # in the order of the keys
        self.place[pc.sort_indices(self.doc_ids, null_placement="at_start").to_numpy()] = np.arange(self.n_docs)
        norms = K1 * (1 - B + B * lengths / mean_words)
        self.scores = counts * (K1 + 1) / (counts + norms[self.docs])
        term_starts = np.concatenate([[0], np.cumsum(doc_counts, dtype=np.int64)])
        blocks = self.docs // BLOCK
        new = np.ones(len(blocks), bool)
        new[1:] = blocks[1:] != blocks[:-1]
        new[term_starts[:-1]] = True
        self.entry_starts = np.flatnonzero(new).astype(np.int32)
        self.entry_sizes = np.diff(self.entry_starts, append=len(blocks))
        self.entry_blocks = blocks[self.entry_starts]
        self.entry_best = np.maximum.reduceat(self.scores, self.entry_starts) if len(blocks) else self.scores
        self.term_entries = np.searchsorted(self.entry_starts, term_starts)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least the k-th best score and ``least``, and their scores."""
        sizes = self.term_entries[terms + 1] - self.term_entries[terms]
        entries = _ranges(self.term_entries[terms], sizes)
        weights = np.repeat(weights, sizes)
        blocks = self.entry_blocks[entries]
        # Sums of floats depend on their order; the margin keeps a bound from falling short.
        bounds = np.bincount(blocks, self.entry_best[entries] * weights, -(-self.n_docs // BLOCK)) * (1 + 1e-9)
        order = np.argsort(-bounds)
        falling = -bounds[order]
        scores, done = np.zeros(self.n_docs), 0
        step = len(bounds) if least else 1 + k // 4  # without a score to reach, find one in few blocks
        while True:
            reach = np.searchsorted(falling, -least, "right") if least else np.searchsorted(falling, 0.0)
            if done >= reach:
                break
            chosen = np.zeros(len(bounds), bool)
            chosen[order[done:min(done + step, reach)]] = True
            now = np.flatnonzero(chosen[blocks])
            sizes = self.entry_sizes[entries[now]]
            postings = _ranges(self.entry_starts[entries[now]], sizes)
            scores += np.bincount(self.docs[postings], self.scores[postings] * np.repeat(weights[now], sizes), self.n_docs)
            done, step = done + step, step * 4
            if self.n_docs > k:
                least = max(least, np.partition(scores, -k)[-k])
        docs = np.flatnonzero((scores >= least) & (scores > 0))
        return docs, scores[docs]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _search(pairs: Iterable[pa.RecordBatch], mean_words: float, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of a task's shards for every query that it is given.

    What a query found in one shard raises the score that documents of the next ones have to reach.
    """
    number, shard, reached, answers = None, None, {}, []
    for batch in pairs:
        for at in range(batch.num_rows):
            pair = pa.Table.from_batches([batch.slice(at, 1)])
            if number != pair["shard"][0].as_py():
                shard = None  # frees its memory before the next one is built
                number, shard = pair["shard"][0].as_py(), Shard(pair, mean_words)
            asked = pa.Table.from_struct_array(pair["asked"].combine_chunks().flatten())
            scores = reached.setdefault(pair["bundle"][0].as_py(), np.zeros((asked.num_rows, k)))
            answers.append((scores[:, 0], *_answer(shard, asked, k, scores)))
    for least, rows, answer in answers:  # ``least`` has grown to the k-th best score of all shards
        yield from answer.filter(pa.array(answer["score"].to_numpy() >= least[rows])).to_batches()


def _answer(shard: Shard, asked: pa.Table, k: int, reached: np.ndarray) -> tuple[np.ndarray, pa.Table]:
    """The shard's k best documents for every query, without those that k others surpass, and before
    them the number of each one's query.

    ``reached`` holds the k best scores of every query so far, in ascending order, and is brought up to date.
    """
    terms = asked["terms"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(terms).to_numpy())
    terms = terms.flatten().to_numpy()
    weights = asked["weights"].combine_chunks().flatten().to_numpy()
    at = np.minimum(np.searchsorted(shard.terms, terms), max(len(shard.terms) - 1, 0))
    known = shard.terms[at] == terms if len(shard.terms) else np.zeros(len(terms), bool)
    rows, docs, scores, start = [], [], [], 0
    for row, end in enumerate(ends):
        here = known[start:end]
        found, value = shard.best(at[start:end][here], weights[start:end][here], k, reached[row, 0])
        top = np.lexsort((shard.place[found], -value))[:k]
        rows.append(np.full(len(top), row))
        docs.append(found[top])
        scores.append(value[top])
        reached[row] = np.sort(np.concatenate([reached[row], value[top]]))[-k:]
        start = end
    rows = np.concatenate(rows)
    return rows, pa.table({"query_id": asked["query_id"].take(pa.array(rows)),
                           "text_hash": asked["text_hash"].take(pa.array(rows)),
                           "doc_id": shard.doc_ids.take(pa.array(np.concatenate(docs))),
                           "score": np.concatenate(scores)})
