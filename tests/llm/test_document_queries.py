"""The document queries, column by column, against plain Python over a small stored table."""

import hashlib
import zlib

import numpy as np
import pytest
import xxhash

from starpress.llm import queries


@pytest.fixture()
def root(documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def _octets(corpus):
    return {row[0]: (row[1] or "").encode() for row in corpus}


def test_shards_hold_every_document_once(spark, root, corpus):
    rows = queries.shard_documents(spark, root).collect()
    texts = _octets(corpus)
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    assert len(rows) == len(texts) and {r["law"] for r in rows} == {"bytes"}
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(slots) <= set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints_and_their_groups(spark, root, corpus):
    prints = {}
    for i, text in _octets(corpus).items():
        words = text.lower().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], np.uint64)
        prints[i] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    group = {i: i for i in prints}
    for i in sorted(prints):  # the smallest id reaches everything linked to it, step by step
        reached = [i] if group[i] == i else []
        while reached:
            at = reached.pop()
            for j in prints:
                if group[j] == j and j > i and (prints[at] ^ prints[j]).bit_count() <= 2:
                    group[j] = i
                    reached.append(j)
    found = queries.near_duplicate_documents(spark, root).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {
        i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_what_is_left_without_repeated_passages(spark, root, corpus):
    earlier, expected = set(), {}
    for i, text in sorted(_octets(corpus).items()):
        own = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = np.zeros(len(text) + 1, bool)
        for k, part in enumerate(own):
            if part in earlier:
                gone[k:k + 50] = True
        earlier.update(own)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(b for b, removed in zip(text, gone) if not removed)
        expected[i] = (len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    found = queries.documents_without_repeats(spark, root).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == expected


def test_pieces_restore_every_text(spark, root, corpus):
    rows = {r["doc_id"]: r for r in queries.document_pieces(spark, root).collect()}
    assert set(rows) == {row[0] for row in corpus}
    for i, text, *_ in corpus:
        if text is not None:
            assert rows[i]["restored"] and rows[i]["n_pieces"] == len(rows[i]["pieces"]) > 0
