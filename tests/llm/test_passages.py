"""Removal of repeated passages."""

import random

import pytest
from pyspark.sql import functions as F

from starpress.llm import common, repeated_passages
from tests.llm.conftest import prose


def _expected(docs, length=50):
    """Covered bytes by looking up every string of every document with a smaller id."""
    seen, out = {}, {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        strings = [data[i:i + length] for i in range(len(data) - length + 1)]
        covered = [False] * len(data)
        for i, s in enumerate(strings):
            if s in seen:
                covered[i:i + length] = [True] * length
        for s in strings:
            seen.setdefault(s, doc)
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out[doc] = (len(data), bytes(b for b, c in zip(data, covered) if not c), spans)
    return out


@pytest.fixture()
def passages(corpus):
    """Documents that share one passage amid other text, besides copies and odd rows."""
    rng = random.Random(2)
    shared = prose(rng, "en", 40)
    more = [(1000 + i, prose(rng, "de", 20) + shared + prose(rng, "fr", 20)) for i in range(60)]
    return [c[:2] for c in corpus] + more + [(2000, "ab" * 4000), (2001, "é" * 300), (2002, "ab" * 90)]


@pytest.mark.parametrize("crowded, compared", [(1 << 24, 1 << 19), (2000, 1000)])
def test_bytes_seen_in_earlier_documents_go(spark, passages, monkeypatch, crowded, compared):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    monkeypatch.setattr(repeated_passages, "COMPARED", compared)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    docs = spark.createDataFrame(passages, "doc_id long, text string").withColumn("kept", F.lit(1)).repartition(4)
    rows = repeated_passages.remove_repeats(docs).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), r["n_spans"]) for r in rows} == _expected(passages)


def test_whole_characters_stay_readable(spark):
    rows = [(1, "é" * 40), (2, "aé" + "é" * 40 + "ü" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = repeated_passages.remove_repeats(docs, whole_characters=True).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in kept}[2].replace("é", "") == "a" + "ü" * 9


def test_no_documents(no_documents):
    assert repeated_passages.remove_repeats(no_documents).count() == 0
