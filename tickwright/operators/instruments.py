"""The instrument list: ordinals of its lines, and joins of ticks against it.

The list is a dimension table.  It is broadcast only after its row count has been checked against
a limit; a longer list is joined by shuffle, where adaptive execution splits a hot instrument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.ranking import with_row_number

# Largest instrument table (one row per code) that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def list_ordinals(instruments: DataFrame) -> DataFrame:
    """``ordinal, code``: zero-based position of each list line ordered by ``list_pos``; codes as stored."""
    return with_row_number(instruments.select("list_pos", "code"), [F.col("list_pos")], "ordinal", start=0) \
        .select("ordinal", "code")


def first_ordinals(instruments: DataFrame) -> DataFrame:
    """``code, ordinal``: the smallest ordinal of each distinct code of the list."""
    return list_ordinals(instruments).groupBy("code").agg(F.min("ordinal").alias("ordinal"))


def tick_ordinals(prints: DataFrame, instruments: DataFrame) -> DataFrame:
    """``seq, code, ordinal`` for each print: its code's first list position, or -1 when unlisted."""
    codes = broadcast_if_small(first_ordinals(instruments))
    return (prints.join(codes, "code", "left")
            .select("seq", "code", F.coalesce("ordinal", F.lit(-1).cast("bigint")).alias("ordinal")))


def census(prints: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per listed code: its first ordinal, the number of its prints, and whether it traded."""
    counts = prints.groupBy("code").agg(F.count(F.lit(1)).alias("n_ticks"))
    n = F.coalesce("n_ticks", F.lit(0).cast("bigint"))
    return (first_ordinals(instruments).join(counts, "code", "left")
            .select("code", "ordinal", n.alias("n_ticks"), (n > 0).alias("active")))
