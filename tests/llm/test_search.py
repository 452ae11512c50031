"""BM25 search against scoring every document."""

import math
from collections import Counter, defaultdict

import pytest

from starpress.llm import text_search


def _expected(rows, asked, k):
    words = [(i, Counter((text or "").encode().lower().split())) for i, text in rows]
    mean = sum(sum(c.values()) for _, c in words) / len(words)
    df = Counter(w for _, c in words for w in c)
    out = {}
    for q, text in asked:
        query = Counter((text or "").encode().lower().split())
        scores = defaultdict(float)
        for i, c in words:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            for w in query.keys() & c.keys():
                scores[i] += (query[w] * math.log(1 + (len(words) - df[w] + 0.5) / (df[w] + 0.5))
                              * c[w] * 2.2 / (c[w] + norm))
        out[q] = sorted(((round(s, 6), -i) for i, s in scores.items()), reverse=True)[:k]
    return {q: found for q, found in out.items() if found}


@pytest.mark.parametrize("shard_words", [8_000_000, 3000])
def test_best_documents_equal_full_scoring(spark, monkeypatch, documents, corpus, shard_words):
    monkeypatch.setattr(text_search, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(text_search, "QUERY_TERMS", shard_words)
    queries = documents.where("doc_id % 7 = 0 or doc_id >= 330")
    found = defaultdict(list)
    for r in text_search.search(documents, queries.unionAll(queries), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((round(r.score, 6), -r.doc_id))
        assert r.rank == len(found[r.query_id])
    texts = [(row[0], row[1]) for row in corpus]
    assert found == _expected(texts, [t for t in texts if t[0] % 7 == 0 or t[0] >= 330], 5)


def test_empty_tables_find_nothing(documents, no_documents):
    assert text_search.search(no_documents, documents).count() == 0
    assert text_search.search(documents, no_documents).count() == 0
    assert text_search.search(documents.withColumn("text", documents.text.substr(0, 0)), documents).count() == 0


def test_queries_meet_the_index_without_a_shuffle(monkeypatch, capsys, documents):
    def explained(df, name):
        df.explain()
        return df

    monkeypatch.setattr(text_search, "stored", explained)
    text_search.search(documents, documents)
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan
    assert plan.count("Exchange ") == 1  # the answers, to be ranked
