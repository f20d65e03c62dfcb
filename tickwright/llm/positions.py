"""Running totals over a whole table without sorting it in one task.

Rows go to buckets whose order is the order of the total.  What each bucket sums to is a small table; its
running total gives every bucket the total before it, and a window inside the bucket does the rest.  With
``bucket_count`` buckets, both the buckets and their table grow with the square root of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_count(rows: int) -> int:
    return max(1, math.isqrt(rows))


def with_total_before(df: DataFrame, amount: str, bucket: str, order: list[Column], name: str,
                      group: str | None = None) -> DataFrame:
    """``df`` with ``name`` = the sum of ``amount`` over all rows before each one, within its ``group`` if given.

    Rows are ordered by ``bucket`` and then ``order``.  ``amount``, ``bucket`` and ``group`` are columns without nulls.
    """
    keys = [*([group] if group else []), bucket]
    earlier = Window.partitionBy(*keys[:-1]).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys).agg(F.sum(amount).alias(f"{name}_sum"))
               .select(*keys, F.coalesce(F.sum(f"{name}_sum").over(earlier), F.lit(0)).alias(f"{name}_offset")))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(offsets, keys)
            .withColumn(name, F.col(f"{name}_offset") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .drop(f"{name}_offset"))
