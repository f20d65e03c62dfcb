"""Text reports and on-disk layouts of tick data.

The daily report line reads ``(2026-03-02,List((000002,09:45:30,15.5), (000003,09:40:00,10.0)))``;
a date without early locks reads ``(2026-03-05,List())``.  Minutes are the shortest decimal text of
the double.  The flow report line reads ``((2026-03-02,000021),(4000000000,0,4000000000))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.text import double_text
from tickwright.sources.tables import TICKS_SCHEMA


def report_lines(report: DataFrame) -> DataFrame:
    """``date, line`` for each row of an early-lock report (``date, locks``)."""
    def entry(x: Column) -> Column:
        return F.concat(F.lit("("), x["code"], F.lit(","), x["lock_time"], F.lit(","),
                        double_text(x["lock_minutes"]), F.lit(")"))

    line = F.concat(F.lit("("), F.col("date").cast("string"), F.lit(",List("),
                    F.array_join(F.transform("locks", entry), ", "), F.lit("))"))
    return report.select("date", line.alias("line"))


def flow_lines(flows: DataFrame) -> DataFrame:
    """Flow records with ``line = ((date,code),(inflow,outflow,net))`` added."""
    line = F.concat(F.lit("(("), F.col("date").cast("string"), F.lit(","), F.col("code"), F.lit("),("),
                    F.col("inflow").cast("string"), F.lit(","), F.col("outflow").cast("string"), F.lit(","),
                    F.col("net").cast("string"), F.lit("))"))
    return flows.withColumn("line", line)


def write_single_text(lines: DataFrame, path: str, order: list[str]) -> None:
    """Write the ``line`` column as one text file in ``order``; fails if ``path`` already exists.

    Report tables have one row per date, so gathering them into one task for the single file is
    bounded by the calendar.
    """
    (lines.repartition(1).sortWithinPartitions(*order).select("line")
     .write.mode("errorifexists").text(path))


def write_ordered_text(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column keeping the partition order of ``lines`` (part files in order)."""
    lines.select("line").write.mode("errorifexists").text(path)


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a written daily report back as ``date, line``."""
    text = spark.read.text(path)
    return text.select(F.to_date(F.substring("value", 2, 10)).alias("date"), F.col("value").alias("line"))


def write_by_instrument(ticks: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Lay out ticks with one folder per code, rows sorted by date, time and seq within a code.

    Range partitioning on ``(code, date, time, seq)`` spreads a hot instrument over several tasks
    (and files) instead of one, and gives no task an empty range when the data has enough keys;
    empty partitions write no files.
    """
    (ticks.repartitionByRange("code", "date", "time", "seq")
     .sortWithinPartitions("code", "date", "time", "seq")
     .write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("code").parquet(path))


def read_by_instrument(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-instrument layout with the ticks schema, so codes stay text with leading zeros."""
    return spark.read.schema(TICKS_SCHEMA).parquet(path).select(*[c.split()[0] for c in TICKS_SCHEMA.split(", ")])
