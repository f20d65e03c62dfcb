"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word shingles, so texts that
share most shingles differ in few bits.  To find all fingerprints within ``MAX_DISTANCE`` bits without
comparing all of them, each is cut into three segments of up to 22 bits.  With at most four differing bits

* either one segment is equal and another differs in at most two bits, or
* every segment differs in one or two bits.

Golay keys (see ``golay``) of two segments that differ in at most two bits meet, so fingerprints
get one set of keys for each case -- an exact segment with a Golay key of another, and Golay keys of all
three -- of 33 to 36 bits, long enough that strangers seldom meet.  Fingerprints that share a key are then compared bit
by bit.  Equal fingerprints are one entry throughout, and a key passes on one link for each
fingerprint it connects, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickwright.llm import golay
from tickwright.llm.components import connected_components
from tickwright.llm.text import cut_lineage, free_name, utf8

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# (first bit, number of bits) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
_HASHES_AT_ONCE = 1 << 16
_PRINTS_AT_ONCE = 1 << 12


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number; 0 for a text without words.

    ASCII letters are lower-cased.  Shingles are joined by one space and count as often as they occur; a
    text with fewer words than a shingle is one shingle.  A bit is set if it is set in over half the hashes.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), ">u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of fingerprints as signed 64-bit numbers."""
    @arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t, shingle_words) for t in utf8(texts)), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return prints(text)


def candidate_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and, beside each, the place of its fingerprint in ``prints`` (unsigned 64-bit numbers)."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.int64) for at, bits in SEGMENTS]
    near = [golay.keys(part) for part in parts]
    keys = []
    for kind, (i, j) in enumerate(permutations(range(3), 2)):
        keys.append(np.where(near[j] >= 0, (kind << 40) | (parts[i][:, None] << 12) | near[j], -1))
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    every = np.where((a >= 0) & (b >= 0) & (c >= 0), (6 << 40) | (a << 24) | (b << 12) | c, -1)
    keys.append(every.reshape(len(prints), -1))
    table = np.concatenate(keys, axis=1)
    rows, places = np.nonzero(table >= 0)
    return table[rows, places], rows


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = batch.column(0).to_numpy(zero_copy_only=False)
        for at in range(0, len(every), _PRINTS_AT_ONCE):
            some = every[at:at + _PRINTS_AT_ONCE]
            keys, rows = candidate_keys(some.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[rows])], names=["key", "print"])


def _group_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join every connected set of fingerprints within one key's group.

    Each fingerprint is compared only with those no set has taken yet, so a dense group is soon done.
    """
    left = prints
    while len(left) > 1:
        root, left, waiting = left[0], left[1:], [left[0]]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= max_distance
            if near.any():
                found, left = left[near], left[~near]
                waiting.extend(found)
                yield found, np.full(len(found), root)


def _links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of equal keys; the rows come sorted by key."""
    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.concatenate((starts, [len(keys)])))
        twos = starts[sizes == 2]
        a, b = prints[twos], prints[twos + 1]
        near = np.bitwise_count(a ^ b) <= max_distance
        found = [(a[near], b[near])]
        for at, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            found.extend(_group_links(prints[at:at + size], max_distance))
        columns = [np.concatenate(c).view(np.int64) for c in zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b"])

    # The last group of a batch may go on in the next one, so it waits.
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[0][0][0] != keys[0]):
            held.append((keys[:last], prints[:last]))
            yield linked(*(np.concatenate(c) for c in zip(*held, strict=True)))
            held = []
        elif last:
            yield linked(keys[:last], prints[:last])
        held.append((keys[last:], prints[last:]))
    if held:
        yield linked(*(np.concatenate(c) for c in zip(*held, strict=True)))


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits of each other.

    ``prints`` has one column of distinct signed 64-bit fingerprints.  The links join the same sets as all close
    pairs would, but may lead from one fingerprint to another through third ones.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the keys find fingerprints up to {MAX_DISTANCE} differing bits")
    keyed = prints.mapInArrow(_with_keys, "key long, print long")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; ``component_id``
    is the smallest id that links lead to, the document's own included.  Texts that are null or have no
    words share the fingerprint 0 and are linked like any others.  Repeated rows keep their number.  A row
    without id takes part; if no row of its component has one, ``component_id`` is null.
    """
    prints = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("print")))
    distinct = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    sets = connected_components(fingerprint_links(distinct.select("print"), max_distance))
    sets = sets.union(sets.select(F.col("root").alias("node"), "root").distinct())
    members = distinct.join(sets.withColumnRenamed("node", "print"), "print")
    joined = members.join(members.groupBy("root").agg(F.min("first_id").alias("set_id")), "root").select("print", "set_id")
    labels = (distinct.join(joined, "print", "left")
              .select("print", F.coalesce("set_id", "first_id").alias("component_id")))
    return (prints.join(labels, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each set of near duplicates, the one with the smallest id.

    Where rows share that id, the one whose text hashes lowest stays, so different texts under one id are told apart.  Rows
    without id go by their text.  All columns are kept as they are.
    """
    key, place = free_name(docs, "_key"), free_name(docs, "_place")
    text_hash = F.xxhash64(text)
    keyed = docs.withColumn(key, F.struct(F.coalesce(F.col(doc_id), text_hash).alias("id"), text_hash.alias("text_hash")))
    kept = (near_duplicates(keyed, key, text, shingle_words, max_distance)
            .where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct())
    first = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return keyed.join(kept, key, "left_semi").withColumn(place, first).where(F.col(place) == 1).select(*docs.columns)
