"""Near-duplicate documents by SimHash, found through Golay-code keys.

A document's 64-bit fingerprint is cut into three segments. When two fingerprints differ
in at most two bits, one segment is equal in both and, beside it, one differs in at most
one bit. Each segment fits into a 23-bit word of the binary Golay code, a perfect code:
every word lies within three bits of exactly one codeword. The codewords decoded from a
word and from its one-bit neighbours are its fuzzy keys, one or six of them, and two words
one bit apart always share a key. Joining on an equal segment together with a fuzzy key
finds every pair; the bit distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, utf8
from .graph import components

SEED = 42
# Keys with more distinct fingerprints than this are linked through shared midpoints
# instead of pairs, so that the work stays linear in the number of fingerprints.
PAIRED_KEY_SIZE = 24
# First bit and width of each fingerprint segment, and the segments (equal, fuzzy) joined.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
JOINED = ((0, 1), (1, 2), (2, 0))
# Generator polynomial of the binary Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
GENERATOR = 0b101011100011


def fingerprint(text: bytes, width: int = 3) -> int:
    """64-bit SimHash of the text's ``width``-word shingles (A-Z lower-cased).

    A bit is set if it is set in over half of the shingles' XXH64 hashes. A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= width:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for at in range(0, total, 65_536):
        columns = [words[at + k:min(total, at + 65_536) + k] for k in range(width)]
        hashes = np.array([digest(join(shingle), SEED) for shingle in zip(*columns)], np.uint64)
        octets = hashes.view(np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(octets[:, k], minlength=256) @ _octet_bits() for k in range(8)])
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


@cache
def _octet_bits() -> np.ndarray:
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@cache
def _corrections() -> np.ndarray:
    """For every syndrome the error of at most three bits that causes it."""
    bits = np.array([1 << k for k in range(23)], np.int64)
    pairs = np.bitwise_or.outer(bits, bits).ravel()
    triples = np.bitwise_or.outer(pairs, bits).ravel()
    errors = np.unique(np.concatenate([[0], bits, pairs, triples]))
    table = np.zeros(2048, np.int64)
    table[_syndromes(errors)] = errors
    return table


def fuzzy_keys(words: np.ndarray) -> np.ndarray:
    """Codeword numbers of each word and its 23 one-bit neighbours (n x 24, with repeats)."""
    near = words[:, None] ^ np.concatenate([[0], 1 << np.arange(23)]).astype(np.int64)
    return (near ^ _corrections()[_syndromes(near)]) >> 11


def _with_fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), width) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))],
                                             names=["id", "bits"])
    return run


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in (batch.slice(at, 8192) for at in range(0, batch.num_rows, 8192)):
            bits = piece["bits"].to_numpy(zero_copy_only=False).view(np.uint64)
            parts = [((bits >> np.uint64(first)) & np.uint64((1 << size) - 1)).astype(np.int64)
                     for first, size in SEGMENTS]
            keys, rows = [], []
            for family, (equal, fuzzy) in enumerate(JOINED):
                found = np.sort(fuzzy_keys(parts[fuzzy]), axis=1)
                new = np.ones(found.shape, bool)
                new[:, 1:] = found[:, 1:] != found[:, :-1]
                row, column = np.nonzero(new)
                keys.append((family << 40) | (parts[equal][row] << 12) | found[row, column])
                rows.append(row)
            row = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), piece["bits"].take(row), piece["id"].take(row)],
                names=["key", "bits", "id"])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """(id, bits): every document's fingerprint as a signed long. Null text counts as empty."""
    rows = docs.select(F.col(key).cast("long").alias("id"), utf8(text).alias("text"))
    return rows.mapInArrow(_with_fingerprints(width), "id long, bits long")


def links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart.

    ``distinct`` has one row (bits, id) per distinct fingerprint. Keys shared by few
    fingerprints give verified pairs. A key shared by many gives no pairs: there, each
    fingerprint is listed under itself and its 64 one-bit neighbours. Two fingerprints at
    most two bits apart meet under their midpoint, all that meet there are at most two bits
    apart, and each is linked to the smallest id among these (at most 65).
    """
    keyed = distinct.mapInArrow(_keyed, "key long, bits long, id long")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = stored(keyed.join(shared, "key"), "shared-keys")
    few = met.where(F.col("n") <= PAIRED_KEY_SIZE)
    pairs = (few.alias("x").join(few.alias("y"), "key")
             .where((F.col("x.id") < F.col("y.id"))
                    & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= 2))
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    many = met.where(F.col("n") > PAIRED_KEY_SIZE).select("bits", "id").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << k if k < 63 else -(1 << 63)).cast("long")
                                             for k in range(64)])
    listed = many.select("id", F.explode(F.transform(flips, lambda f: F.col("bits").bitwiseXOR(f)))
                         .alias("midpoint"))
    met_there = (listed.groupBy("midpoint").agg(F.collect_list("id").alias("ids"))  # at most 65
                 .where(F.size("ids") > 1))
    stars = met_there.select(F.array_min("ids").alias("a"), F.explode("ids").alias("b"))
    return pairs.union(stars.where("a != b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3) -> DataFrame:
    """Every document's fingerprint and group.

    Returns (key, bits, component): documents whose fingerprints differ in at most two bits
    are linked, and ``component`` is the smallest key reachable over links, the document's
    own included. Null and empty texts share fingerprint 0. Repeated rows stay, each with
    its group; rows with a null key have no influence on the group's id. Other columns of
    the input are ignored, and an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, key, text, width), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = components(links(distinct.where("id is not null")))
    named = (distinct.join(groups, F.col("id") == F.col("node"), "left")
             .select("bits", F.coalesce("component", "id").alias("component")))
    return prints.join(named, "bits").select(F.col("id").alias(key), "bits", "component")
