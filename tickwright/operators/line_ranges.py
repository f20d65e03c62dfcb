"""Sets of line numbers kept as ranges, so that a whole file takes one row and not one for each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCHEMA = "file_name STRING, first_line BIGINT, last_line BIGINT"
# Ranges are first found within stretches of this many lines, so that no task gets a whole file's lines.
_STRETCH_BITS = 16


def ranges(lines: DataFrame) -> DataFrame:
    """The runs of consecutive ``line_no`` in each ``file_name``; repeated lines count once."""
    stretch = F.shiftright("line_no", _STRETCH_BITS).alias("stretch")
    place = F.row_number().over(Window.partitionBy("file_name", "stretch").orderBy("line_no"))
    short = (lines.select("file_name", "line_no", stretch).distinct().withColumn("run", F.col("line_no") - place)
             .groupBy("file_name", "stretch", "run").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")))
    return merged(short.select("file_name", "first_line", "last_line"))


def merged(parts: DataFrame) -> DataFrame:
    """Ranges that overlap or follow each other become one."""
    by_line = Window.partitionBy("file_name").orderBy("first_line", "last_line")
    reached = F.max("last_line").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first_line") > reached + 1, F.lit(True)).cast("int")
    return (parts.withColumn("starts", starts).withColumn("run", F.sum("starts").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("file_name", "run").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
            .drop("run"))


def outside(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose number lies in none of the ranges ``known`` of their file."""
    known = known.select(F.col("file_name").alias("_file"), "first_line", "last_line")
    inside = (F.col("file_name") == F.col("_file")) & F.col("line_no").between(F.col("first_line"), F.col("last_line"))
    return lines.join(known, inside, "left_anti")
