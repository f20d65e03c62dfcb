"""Reproducible shuffle into shards by a Feistel permutation of row numbers.

Rows are numbered in an order that depends only on their content.  A Feistel network maps the numbers of
a power-of-four range onto themselves; results at or above the number of rows are mapped again until they fall
below it (cycle walking).  So a row's shard and slot follow from its number, the number of rows and the seed
alone, no place is taken twice, and none stays empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickwright.llm.positions import bucket_count, with_total_before

SHARDS = 24
SEED = 17
ROUNDS = 6


def _scrambled(numbers: np.ndarray) -> np.ndarray:
    """The numbers hashed by the SplitMix64 finaliser."""
    numbers = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(31)


def permuted(numbers: np.ndarray, n: int, seed: int = SEED) -> np.ndarray:
    """The place from 0 to ``n`` - 1 of each row number; all numbers together fill all places."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = _scrambled(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    places = numbers.astype(np.uint64)
    walking = np.arange(len(places))
    while len(walking):
        left, right = places[walking] >> half, places[walking] & low
        for key in keys:
            left, right = right, left ^ _scrambled(right + key) & low
        places[walking] = left << half | right
        walking = walking[places[walking] >= n]
    return places.astype(np.int64)


def permuted_place(number: Column, n: int, seed: int = SEED) -> Column:
    @arrow_udf("long")
    def place(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(zero_copy_only=False), n, seed))

    return place(number)


def with_shards(docs: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` as ``doc`` with its ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The shards' row counts differ by one at most.  ``order`` names the columns that tell rows apart; rows equal in
    all of them are interchangeable, and nulls are values like any other.  An empty table gives an empty result.
    """
    rows = docs.count()
    key = F.xxhash64(*(F.col(f"doc.{c}") for c in order), F.lit(seed))
    numbered = with_total_before(
        docs.select(F.struct(*docs.columns).alias("doc")).withColumn("one", F.lit(1).cast("long"))
        .withColumn("bucket", F.pmod(key, F.lit(bucket_count(rows)))),
        "one", "bucket", [key, *(F.col(f"doc.{c}") for c in order)], "number")
    place = numbered.select("doc", permuted_place(F.col("number"), max(rows, 1), seed).alias("place"))
    return place.select("doc", (F.col("place") % shards).cast("int").alias("shard"),
                        F.floor(F.col("place") / shards).alias("slot"))
