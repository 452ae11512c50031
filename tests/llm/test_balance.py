"""Sharding and source mixing."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starpress.llm import mixing, sharding


def _size(text):
    return len((text or "").encode()) + 8


def test_shards_are_contiguous_balanced_and_gapless(documents, corpus):
    weighed = documents.withColumn("size", F.octet_length(F.coalesce("text", F.lit(""))) + 8)
    rows = sorted(sharding.assign_shards(weighed, ["doc_id"], "size", 5).collect(),
                  key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == [c[0] for c in corpus]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    total, largest = sum(_size(c[1]) for c in corpus), max(_size(c[1]) for c in corpus)
    members = defaultdict(list)
    for r in rows:
        members[r["shard"]].append(r)
    for shard in members.values():
        assert [r["slot"] for r in shard] == list(range(len(shard)))
        assert abs(sum(r["size"] for r in shard) - total / 5) <= largest


def test_sharding_an_empty_table(no_documents):
    assert sharding.assign_shards(no_documents, ["doc_id"], "size", 5).count() == 0


def _expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Give out shares by weight again and again until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    targets, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = {n: left * weight[n] / sum(weight[f] for f in free) for n in free}
        full = {n for n in free if share[n] > most * sizes[n]}
        if not full:
            return targets | share
        for n in full:
            targets[n] = most * sizes[n]
            left -= targets[n]
        free -= full
    return targets


@pytest.mark.parametrize("leaf_rows", [16_384, 10])
def test_mix_meets_the_targets(documents, corpus, monkeypatch, leaf_rows):
    monkeypatch.setattr(mixing, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    words = {c[0]: len(re.findall(r"[^\x20\x09-\x0D]+", c[1] or "")) for c in corpus}
    source = {c[0]: c[3] for c in corpus}
    sizes, largest = defaultdict(int), defaultdict(int)
    for doc, n in words.items():
        sizes[source[doc]] += n
        largest[source[doc]] = max(largest[source[doc]], n)
    targets = _expected_targets(sizes)
    rows = mixing.mix(documents).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(words)
    taken = defaultdict(int)
    for r in rows:
        assert r["size"] == words[r["doc_id"]] and r["taken"] in {r["size"] * k for k in range(4)}
        assert r["target"] == pytest.approx(targets[source[r["doc_id"]]])
        taken[source[r["doc_id"]]] += r["taken"]
    for name, target in targets.items():
        assert abs(taken[name] - target) <= largest[name]
    again = mixing.mix(documents.repartition(3)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_repeat_as_decided(documents):
    decided = mixing.mix(documents)
    mixed = mixing.repeat_by_copies(documents, decided)
    assert mixed.columns == documents.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {r["doc_id"]: r["copies"] for r in decided.collect() if r["copies"]}


def test_mixing_an_empty_table(no_documents):
    assert mixing.mix(no_documents).count() == 0
