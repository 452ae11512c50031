"""Prepare a document table for language model training, stage by stage.

``run`` applies the stages to the ``documents`` table below a root folder. Every stage takes
the documents its predecessor kept; between stages they are written to the shared checkpoint
folder, so a lost executor costs one stage's tasks at most. What a stage stores on the way is
deleted when it ends. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpress.llm import fuzzy_fingerprints, language, mixing, pieces, repeated_passages
from starpress.llm.common import stored, stored_alone
from starpress.llm.queries import piece_vocabulary
from starpress.sources.reader import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those unlike every learned language.

    The languages are learned from the documents' own labels. If none has one, there is
    nothing to judge by and all documents with a letter stay.
    """
    model = language.train(docs, F.lit(True))
    judged = language.predict(docs, model)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return judged.where("lang_known").select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates.

    Rows are told apart by their place in a stored copy, so repeated rows and rows without an id are
    duplicates like any other.
    """
    rows = stored(docs.withColumn("_place", F.monotonically_increasing_id()), "numbered-documents")
    found = fuzzy_fingerprints.near_duplicates(rows, key="_place")
    others = found.where(F.col("component") != F.col("_place")).select("_place")
    return rows.join(others, "_place", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that a document with a smaller id already holds."""
    cut = (repeated_passages.remove_repeats(docs, whole_characters=True)
           .withColumn("text", F.col("kept").cast("string"))
           .withColumn("n_chars", F.length("text").cast("long")))
    return cut.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents until the sources stand in their target proportions.

    A document taken twice is there as two equal rows.
    """
    return mixing.repeat_by_copies(docs, mixing.mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Segment every text into vocabulary pieces: doc_id, source, lang and pieces."""
    return pieces.encode(docs.select("doc_id", "source", "lang", "text"), piece_vocabulary()).drop("text")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored_alone(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
