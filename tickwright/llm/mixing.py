"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words.  A document's expected number of copies is its source's target over
its source's size.  The expected copies are summed up along the source and one random offset is added; a document
is taken once for every whole number its part of the sum crosses.  So each document gets its expected copies
rounded down or up, and because the sum runs from short texts to long ones, the words taken stay close to the target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.positions import bucket_count, with_total_before
from tickwright.llm.text import cut_lineage, free_name, n_words, text_key

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
SEED = 17
# Expected copies are summed as whole numbers of 2^-20 copies, so that the sum is exact in any order.
UNIT_BITS = 20
# Texts whose sizes differ by less than about a tenth lie in one size class.
CLASSES_PER_DOUBLING = 8


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``target``.

    The sources, ordered by name with null last, take the ``weights`` in turn and divide ``share`` times the total
    size by them.  A target stops at ``max_copies`` times its source's size; what is over goes to the other sources,
    again by weight.  In order of size per weight, the sources that stop come first, so the amount due to one unit
    of weight is the largest of what remains at each source.
    """
    if not share <= max_copies:
        raise ValueError("the sources can't fill the share without more copies than allowed")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(max_copies))
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
                .withColumn("cap", cap))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every, from_here = Window.partitionBy(), by_cap.rowsBetween(0, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    remains = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (weighted.withColumn("due", remains / F.sum("weight").over(from_here))
            .withColumn("due", F.max("due").over(every))
            .select("source", "source_size", F.least("cap", F.col("weight") * F.col("due")).alias("target")))


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_copies: float = MAX_COPIES, seed: int = SEED, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", keep: Sequence[str] | None = None) -> DataFrame:
    """The columns of ``docs`` (those to ``keep``, or all) as ``doc`` with ``size``, ``source_size``, ``target`` and ``copies``, one row each.

    The size is the number of words; null and empty texts have size 0.  A null source is a source like any other.
    The same rows give the same copies, however they are partitioned; equal rows are interchangeable.
    """
    key = F.xxhash64(F.col(doc_id), F.lit(seed))
    # The words are counted once; all else works on these short rows.
    counted = cut_lineage(docs.select(F.struct(*(keep or docs.columns)).alias("doc"), n_words(F.col(text)).alias("size"),
                                      F.col(source).alias("source"), key.alias("place"), F.xxhash64(text).alias("tie")))
    salts = max(1, bucket_count(counted.count()) // 16)
    size_class = F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING)
    sized = (counted.withColumn("key", text_key(F.col("source"))).drop("source")
             .withColumn("bucket", size_class * salts + F.pmod("place", F.lit(salts))))
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_copies).withColumn("key", text_key(F.col("source"))).drop("source")
    unit = 1 << UNIT_BITS
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # By source and bucket, not by source alone, so that no task gets a whole source.
    buckets = sized.select("key", "bucket").distinct().join(targets, "key")
    due = sized.join(buckets, ["key", "bucket"]).withColumn("units", F.least(F.round(expected * unit), F.lit(math.floor(max_copies * unit))).cast("long"))
    placed = with_total_before(due, "units", "bucket", [F.col("size"), F.col("place"), F.col("tie")], "before", "key")
    start = F.col("before") + F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(unit))
    crossed = F.shiftright(start + F.col("units"), UNIT_BITS) - F.shiftright(start, UNIT_BITS)
    return placed.select("doc", "size", "source_size", "target", crossed.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every row repeated or left out as ``with_copies`` says; the columns stay as they are.

    The copies are worked out on row numbers and sizes, so the texts are shuffled only once, when they meet their copies.
    """
    row, copies = free_name(docs, "_row"), free_name(docs, "_copies")
    numbered = cut_lineage(docs.withColumn(row, F.monotonically_increasing_id()))
    taken = (with_copies(numbered, keep=[row], **options).where("copies > 0")
             .select(F.col(f"doc.{row}").alias(row), F.col("copies").cast("int").alias(copies)))
    # The number of one copy takes the place of the number of copies.
    return numbered.join(taken, row).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
