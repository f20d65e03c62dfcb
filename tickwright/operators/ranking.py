"""Global row numbers without funnelling a table through one task.

``row_number()`` over a window with no partition moves every row into one task.  Here the table is
range-partitioned and sorted by the ordering (Spark samples the keys to balance the ranges), each row
is tagged with its partition and its place in it, and the sorted table is checkpointed so later reads
see exactly those tags.  The row count of every partition -- one row per partition, so its size is
bounded by the partition count -- is turned into offsets and broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.session import checkpoint_root

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33


def with_row_number(df: DataFrame, order: list[Column | str], name: str = "row_no",
                    start: int = 1) -> DataFrame:
    """``df`` with ``name`` = position in ``order`` counted from ``start``, partitions returned in that order.

    The ordering should be total (ties broken by a unique column) for the numbers to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
               .select("_part", F.coalesce(F.sum("_rows").over(every), F.lit(0)).alias("_offset")))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + F.lit(start))
            .drop("_part", "_mono", "_offset")
            .sortWithinPartitions(name))
