"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.session import checkpoint_root

# A word is a run of characters other than ASCII white space, which is also how bytes.split() cuts.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes; null stays None."""
    return texts.cast(pa.binary()).to_pylist()


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` of rows that come sorted by it, each as one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else []
        for start, end in pairwise(starts):
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def n_words(text: Column) -> Column:
    """Number of words of a text column; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_key(column: Column) -> Column:
    """A text column as a join and grouping key that is never null; null and empty stay apart."""
    return F.when(column.isNull(), "-").otherwise(F.concat(F.lit("+"), column))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, so that helper columns never clash."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def documents(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
