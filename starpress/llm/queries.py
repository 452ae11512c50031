"""The text operators applied to the stored tables.

Every function takes the session and a folder of Parquet tables, reads the whole table it
is made for and returns the operator's result as a DataFrame.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpress.sources.reader import table_path

from . import (conversation_repair, fuzzy_fingerprints, hidden_markov, language, mixing, packing, page_text, pieces,
               repeated_passages, sharding, text_search, vector_neighbours, whitening)
from .common import id_remainder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 contiguous shards of near-equal size.

    A document weighs its UTF-8 bytes plus 8 (a null text: 8). ``text_crc32`` lets a reader
    of a shard verify the text; a null text has the checksum of no bytes, 0.
    """
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return (sharding.assign_shards(rows, ["doc_id", "text_crc32"], "size", 24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best BM25 matches in all documents for every twentieth document's whole text."""
    docs = _table(spark, root, "documents")
    return text_search.search(docs, docs.where(F.col("doc_id") % 20 == 0))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document gives to a mix of all sources weighted 5, 2, 1."""
    return (mixing.mix(_table(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "copies"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    Documents with remainder 1 are held out: nothing is learned from them.
    """
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    model = language.train(docs, ~held_out)
    return (language.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of three words,
    links at two or fewer differing bits."""
    found = fuzzy_fingerprints.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other page parts."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return (page_text.extract(pages, page_text.train(pages))
            .withColumn("n_chars", F.length("text").cast("long")))


def piece_vocabulary(folder: str | None = None) -> pieces.PieceVocabulary:
    """The 32,000-piece vocabulary in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return pieces.PieceVocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding restores its text."""
    vocabulary = piece_vocabulary()
    docs = _table(spark, root, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs.withColumn("text_hash", F.xxhash64("text")), vocabulary).drop("text")
    return (pieces.decode(encoded, vocabulary)
            .select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                    (F.xxhash64("text") == F.col("text_hash")).alias("restored")))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is to a hidden Markov model of nine tenths of them.

    Documents with remainder 0 are held out of training and counts.
    """
    held_out = F.coalesce(id_remainder("doc_id", 10) == 0, F.lit(False))
    scored = hidden_markov.score(_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once 50-byte strings of earlier documents are removed."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more."""
    found = vector_neighbours.near_duplicates(_table(spark, root, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def repaired_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and checksum of the repaired turns of every conversation.

    ``conversations`` lists all ``conv_id``; one without rows has nothing to repair.
    """
    audits = conversation_repair.audit(rows)
    checksums = conversation_repair.checksums(conversation_repair.repair(rows, audits))
    parts = (conversations.select("conv_id").distinct().unionByName(audits, allowMissingColumns=True)
             .unionByName(checksums, allowMissingColumns=True))
    of_nothing = {"audit": "", "sha256": hashlib.sha256().hexdigest()}
    columns = [*conversation_repair.AUDIT, "sha256"]
    return (parts.groupBy("conv_id").agg(*[F.coalesce(F.max(c), F.lit(of_nothing.get(c, 0))).alias(c) for c in columns])
            .withColumnRenamed("sha256", "repaired_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the four strongest principal components, at unit variance."""
    vectors = whitening.whole_vectors(_table(spark, root, "embeddings"))
    model = whitening.fit(vectors, 4)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    rows = whitening.whiten(vectors, model).select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(F.col("key").alias("vec_id"), (F.col("at") + 1).alias("component"),
                       F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def pack_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents in sequences of 1,024 tokens; every document ends with token 2.

    The vocabulary file ``byte_bpe_50k.tiktoken`` lies in ``folder`` (default: environment variable
    TOKENIZER_DIR).
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = packing.cut(_table(spark, root, "documents"), packing.read_vocabulary(path), 1024, end=2)
    return packing.pack(cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)
