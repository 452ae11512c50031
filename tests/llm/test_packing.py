"""Packing: token ids, places without gaps, and few sequences."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starpress.llm import packing
from starpress.llm.queries import pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    return packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True  # their names in a text are ordinary text
    return found


def test_ids_equal_those_of_the_full_tokenizer(vocabulary, tokenizer):
    rng = random.Random(4)
    signs = " \n\t\xa0 'sdAbé߀漢字ا٣½́\U0001f600\x00<|>endoftext0123"
    for text in ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(3000)] + ["<|endoftext|>", "a" * 5000]:
        assert list(vocabulary.encode_ordinary(text)) == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_document_is_packed_whole(spark, documents, corpus, tokenizer, tmp_path):
    more = ("en", "again", "c", 1, "i", 1, 1)
    extra = [(corpus[0][0], corpus[0][1], *more)] * 2 + [(None, "no id", *more)] * 3
    table = documents.unionByName(spark.createDataFrame(extra, documents.schema))
    table.withColumns({c: F.lit(0) for c in ("piece", "offset", "sequence_id")}) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = pack_documents(spark, str(tmp_path)).collect()
    want = Counter()
    for key, text in [(c[0], c[1]) for c in corpus] + [e[:2] for e in extra]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        bounds = [0, *range(first, len(ids) + 1, 1024)]
        for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
            want[key, n, a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b]))] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    places = defaultdict(list)
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for sequence in places.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(places) <= 1.02 * sum(r["length"] for r in got) / 1024 + 1


def test_sequences_hold_the_ids_of_their_documents(documents, corpus, vocabulary):
    packed = packing.pack(packing.cut(documents, vocabulary, 64, end=2), 64)
    texts = Counter()
    for row in packing.sequences(packed).collect():
        ids = struct.unpack(f"<{len(row['ids']) // 4}I", row["ids"])
        assert len(ids) <= 64
        texts.update(ids)
    assert texts == Counter(i for c in corpus for i in [*vocabulary.encode_ordinary(c[1] or ""), 2])


def fewest(lengths, capacity):
    """The fewest sequences that hold the lengths, by trying all ways."""
    @cache
    def search(left, room):
        if not left:
            return 0
        return min(search(left[:i] + left[i + 1:], room - n) if n <= room
                   else 1 + search(left[:i] + left[i + 1:], capacity - n) for i, n in enumerate(left))
    return search(tuple(sorted(lengths)), 0)


def test_few_sequences_are_used():
    rng = random.Random(6)
    extra = 0
    for _ in range(150):
        lengths = [rng.randint(1, 12) for _ in range(rng.randint(1, 8))]
        stretches, used = packing.arrange(dict(Counter(lengths)), 12)
        assert sum(lengths) <= 12 * used
        extra += used - fewest(lengths, 12)
        assert used - fewest(lengths, 12) <= 1
    assert extra <= 5


def test_large_pieces_are_matched_as_often_as_possible():
    stretches, used = packing.arrange({7: 3, 5: 2, 6: 5}, 12)  # 7+5, 7+5, 7, 6+6, 6+6, 6
    assert used == 6
    assert packing.arrange({}, 12) == ([], 0)


def test_an_empty_table(no_documents, vocabulary):
    assert packing.pack(packing.cut(no_documents, vocabulary, 64, end=2), 64).count() == 0
