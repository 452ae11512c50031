"""Language identification and near-duplicate documents."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starpress.llm import fuzzy_fingerprints as fuzzy
from starpress.llm import language


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Smallest id reachable over links of at most two bits, by comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("paired", [24, 1])
def test_near_duplicates_match_all_pairs(documents, corpus, monkeypatch, paired):
    monkeypatch.setattr(fuzzy, "PAIRED_KEY_SIZE", paired)
    prints = {c[0]: _fingerprint(c[1]) for c in corpus}
    rows = fuzzy.near_duplicates(documents).collect()
    assert {r["doc_id"]: r["bits"] % (1 << 64) for r in rows} == prints
    assert {r["doc_id"]: r["component"] for r in rows} == _groups(prints)


@pytest.mark.parametrize("paired", [24, 2])
def test_links_between_close_random_fingerprints(spark, monkeypatch, paired):
    monkeypatch.setattr(fuzzy, "PAIRED_KEY_SIZE", paired)
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(0, 1 << 63, 60)]
    prints += [p ^ (1 << int(a)) ^ (1 << int(b)) for p in prints for a, b in rng.integers(0, 64, (6, 2))]
    prints = dict(enumerate(dict.fromkeys(prints)))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in prints.items()]
    links = fuzzy.links(spark.createDataFrame(rows, "bits long, id long"))
    found = {r["node"]: r["component"] for r in fuzzy.components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == _groups(prints)


def test_words_one_bit_apart_share_a_golay_key():
    words = np.random.default_rng(1).integers(0, 1 << 23, 500)
    keys = [set(k) for k in fuzzy.fuzzy_keys(words)]
    assert {len(k) for k in keys} == {1, 6}
    for bit in range(23):
        assert all(a & set(b) for a, b in zip(keys, fuzzy.fuzzy_keys(words ^ (1 << bit))))


def test_near_duplicates_of_nothing(no_documents):
    assert fuzzy.near_duplicates(no_documents).count() == 0


def test_languages_of_held_out_texts(documents, corpus):
    held_out = F.col("doc_id") % 3 == F.floor(F.col("doc_id") / 3) % 3
    model = language.train(documents, ~held_out)
    rows = language.predict(documents.where(held_out), model).collect()
    wrong = [r for r in rows if r["doc_id"] < 330 and r["lang_pred"] != r["lang"]]
    assert len(rows) > 100 and not wrong
    assert all(0 <= r["lang_score"] <= 1 for r in rows)
    unlettered = {c[0] for c in corpus if not re.search(r"[^\W\d_]", c[1] or "")}
    everything = language.predict(documents, model).collect()
    assert {r["doc_id"] for r in everything if r["lang_pred"] == "und"} == unlettered


def test_language_without_training_texts(documents, no_documents):
    model = language.train(no_documents, F.lit(True))
    assert {r["lang_pred"] for r in language.predict(documents, model).collect()} == {"und"}


def test_texts_in_no_learned_language_are_dropped(spark, documents, corpus):
    labelled = documents.where("doc_id < 240")
    for learned in (["de"], ["de", "fr"]):
        docs = labelled.withColumn("lang", F.when(F.col("lang").isin(learned), F.col("lang")))
        kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
        assert kept == {c[0] for c in corpus[:240] if c[2] in learned}


def test_one_row_of_every_near_duplicate_group_stays(spark, documents, corpus):
    """Repeated rows and rows without an id are copies like any other."""
    more = ("en", "s", "c", 1, "i", 1, 1)
    again = documents.unionByName(documents).unionByName(
        spark.createDataFrame([(None, text, *more) for text in (corpus[0][1], "a text of its own", "a text of its own")],
                              documents.schema))
    kept = corpus_pipeline.keep_one_near_duplicate(spark, again, "")
    texts = [r["text"] for r in kept.collect()]
    groups = set(_groups({c[0]: _fingerprint(c[1]) for c in corpus}).values())
    assert kept.columns == documents.columns
    assert len(texts) == len(groups) + 1 and texts.count("a text of its own") == 1
