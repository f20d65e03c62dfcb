"""Series kept as runs of equal price, so that new prints update a series without its old prints.

A run says where it starts and ends and how many prints it has.  When a series settled on its close follows from its runs
alone.  A single print is a run of one, so new prints join stored runs by the same rule that makes runs of prints.  Only a
print that falls inside a stored run needs more: it splits the run or is a copy of one of its prints, which a run can't tell.

No run reaches over the border of a ten-minute stretch.  So each stretch is worked on by itself, and the longest series is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators import series as series_ops

# Time and seq are those of the run's first print, so a run has the columns by which a series of prints is ordered.
SCHEMA = "series STRING, date DATE, code STRING, time STRING, seq BIGINT, price DOUBLE, last_time STRING, last_seq BIGINT, n_ticks BIGINT"


def _stretch() -> Column:
    return F.substring("time", 1, 4)


def _end(time: str, seq: str) -> Column:
    return F.struct(F.col(time).alias("time"), F.col(seq).alias("seq"))


def single(prints: DataFrame) -> DataFrame:
    """Each print as a run of one; ``prints`` have no copies."""
    return prints.select("series", "date", "code", "time", "seq", "price", F.col("time").alias("last_time"),
                         F.col("seq").alias("last_seq"), F.lit(1).cast("bigint").alias("n_ticks"))


def overlapping(runs: DataFrame) -> DataFrame:
    """The ``series`` in which a run starts before an earlier one ends, once each."""
    before = (Window.partitionBy("series", _stretch()).orderBy("time", "seq", "last_time", "last_seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.max(_end("last_time", "last_seq")).over(before)
    return runs.select("series", (reached >= _end("time", "seq")).alias("overlaps")).where("overlaps").select("series").distinct()


def combined(runs: DataFrame) -> DataFrame:
    """Neighbours of equal price become one run; ``runs`` don't overlap."""
    order = Window.partitionBy("series", "stretch").orderBy("time", "seq")
    starts = F.coalesce(F.lag("price").over(order) != F.col("price"), F.lit(True)).cast("int")
    numbered = (runs.withColumn("stretch", _stretch()).withColumn("starts", starts)
                .withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    joined = (numbered.groupBy("series", "date", "code", "stretch", "run")
              .agg(F.min(_end("time", "seq")).alias("first"), F.max(_end("last_time", "last_seq")).alias("last"),
                   F.min("price").alias("price"), F.sum("n_ticks").alias("n_ticks")))
    return joined.select("series", "date", "code", "first.time", "first.seq", "price", F.col("last.time").alias("last_time"),
                         F.col("last.seq").alias("last_seq"), "n_ticks")


def lock_records(runs: DataFrame) -> DataFrame:
    """The lock record of each series, equal to that of its prints."""
    at_close = series_ops.close_runs(series_ops.annotate(runs), count=F.sum("n_ticks"))
    return series_ops.lock_time(series_ops.longest_close_run(at_close))
