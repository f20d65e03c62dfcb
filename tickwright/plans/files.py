"""Jobs over raw tick files: validation reports, typed ingest, and the reports computed from files.

Raw files are given as ``tick_lines`` (``file_name, line_no, line``); :func:`tickwright.sources.
tick_files.read_text_lines` produces the same table from a folder of CSV files.  Lines from files
are never de-duplicated: identical lines are separate ticks.  Within a series, ticks are ordered by
time, then file name, then line number.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import flow as flow_ops
from tickwright.operators import series as series_ops
from tickwright.operators.ranking import with_row_number
from tickwright.plans import reports
from tickwright.plans import ticks as tick_plans
from tickwright.session import scratch_path
from tickwright.sources import tick_files
from tickwright.sources.tables import read_table

LINE_SERIES = series_ops.SeriesSpec(keys=("date", "code"), order=("time", "file_name", "line_no"))
TYPED_COLUMNS = ["file_name", "line_no", "date", "code", "time", "dtype", "price", "volume", "amount"]


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tick_lines")


def tick_csv_scan(spark: SparkSession, base: str) -> DataFrame:
    """Good tick lines as typed rows; bad lines are split off (see :func:`tick_line_rejects`)."""
    return tick_files.parse_good(_lines(spark, base), fail_on_bad=False)


def tick_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every bad tick line with the first reason it fails."""
    return tick_files.rejects(_lines(spark, base))


def tick_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per file: all lines, good lines and bad lines by reason."""
    return tick_files.quality_report(_lines(spark, base))


def line_count(spark: SparkSession, base: str) -> DataFrame:
    """Per file: the number of raw lines."""
    return tick_files.line_count(_lines(spark, base))


def hot_line_series(lines: DataFrame) -> list[str]:
    """Series with more raw lines than the hot threshold, keyed by each line's first two fields.

    A line count per ``date,code`` prefix bounds the series' good lines from above, which is enough
    to decide where to split work, without validating every line a second time.
    """
    tag = F.regexp_replace(F.substring_index(F.col("line"), ",", 2), ",", series_ops.SERIES_TAG_SEPARATOR)
    counts = (lines.groupBy(tag.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > series_ops.HOT_SERIES_PRINTS))
    return [r["_t"] for r in counts.select("_t").limit(series_ops.MAX_ROUTED_SERIES + 1).collect()]


def lock_report_from_lines(lines: DataFrame, fail_on_bad: bool = True) -> DataFrame:
    """The early-lock report (``date, locks``) of the good lines of raw tick files."""
    good = tick_files.parse_good(lines, fail_on_bad)
    locks = series_ops.lock_records(good, LINE_SERIES, hot=hot_line_series(lines))
    return series_ops.early_lock_report(locks)


def run_daily_lock_report(lines: DataFrame, out_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the daily report of raw tick files as one text file in date order.

    Without ``quarantine_path`` a bad line fails the job; with it, bad lines and their reasons are
    written there and the report covers the good lines.  Returns the report lines.
    """
    if quarantine_path is not None:
        tick_files.rejects(lines).write.mode("errorifexists").parquet(quarantine_path)
    lines_out = reports.report_lines(lock_report_from_lines(lines, fail_on_bad=quarantine_path is None))
    reports.write_single_text(lines_out, out_path, ["date"])
    return lines_out


def daily_lock_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily early-lock report from raw tick files, written as text and read back as ``date, line``."""
    out = scratch_path(spark, "daily_lock_report")
    run_daily_lock_report(_lines(spark, base), out + "/report", out + "/quarantine")
    return reports.read_report_text(spark, out + "/report")


def flow_report_from_lines(lines: DataFrame, fail_on_bad: bool = True) -> DataFrame:
    """All ``(date, code)`` flow records of the good lines, ranked by net flow, with their text line."""
    good = tick_files.parse_good(lines, fail_on_bad)
    ranked = with_row_number(flow_ops.net_flow(good), [F.col("net").desc(), F.col("date"), F.col("code")], "rank")
    return reports.flow_lines(ranked).select("date", "code", "inflow", "outflow", "net", "rank", "line")


def net_flow_report(spark: SparkSession, base: str) -> DataFrame:
    """Net-flow report from raw tick files, bad lines quarantined, lines written in rank order."""
    out = scratch_path(spark, "net_flow_report")
    lines = _lines(spark, base)
    tick_files.rejects(lines).write.mode("errorifexists").parquet(out + "/quarantine")
    ranked = flow_report_from_lines(lines, fail_on_bad=False)
    reports.write_ordered_text(ranked, out + "/report")
    return ranked


def ingest_tick_lines(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Load raw tick lines into the typed tick table and the quarantine, replacing what each file gave before.

    Both are appended to under a new run number.  The run's file names are written last, to ``<table>-runs``, and
    readers take each file's rows of its last recorded run only.  So a corrected file leaves no old row or reject behind, a run
    that stopped halfway counts for nothing, and a rerun adds nothing.
    """
    run = F.lit(time.time_ns())
    good, bad = tick_files.scan(lines, fail_on_bad=False)
    good.withColumn("run", run).write.mode("append").partitionBy("date").parquet(table_path)
    bad.withColumn("run", run).write.mode("append").parquet(quarantine_path)
    lines.select("file_name").distinct().withColumn("run", run).write.mode("append").parquet(_runs_path(table_path))


def _runs_path(table_path: str) -> str:
    return table_path.rstrip("/") + "-runs"


def _of_last_runs(rows: DataFrame, table_path: str) -> DataFrame:
    runs = rows.sparkSession.read.schema("file_name STRING, run BIGINT").parquet(_runs_path(table_path))
    return rows.join(runs.groupBy("file_name").agg(F.max("run").alias("run")), ["file_name", "run"], "left_semi").drop("run")


def read_typed_ticks(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the typed tick table written by :func:`ingest_tick_lines`."""
    schema = ("file_name STRING, line_no BIGINT, code STRING, time STRING, dtype INT, price DOUBLE, volume INT, amount BIGINT, "
              "run BIGINT, date DATE")
    return _of_last_runs(spark.read.schema(schema).parquet(table_path), table_path).select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, table_path: str, quarantine_path: str) -> DataFrame:
    """Read the bad lines set apart by :func:`ingest_tick_lines`."""
    return _of_last_runs(spark.read.parquet(quarantine_path), table_path)


def tick_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest raw tick lines into a typed table (run twice to show a rerun adds nothing) and read it back."""
    out = scratch_path(spark, "tick_ingest")
    lines = _lines(spark, base)
    for _ in range(2):
        ingest_tick_lines(lines, out + "/ticks", out + "/quarantine")
    return read_typed_ticks(spark, out + "/ticks")


def report_text_sink(spark: SparkSession, base: str) -> DataFrame:
    """The daily early-lock report of the tick table written as one text file, read back as ``date, line``."""
    out = scratch_path(spark, "report_text_sink")
    reports.write_single_text(reports.report_lines(tick_plans.daily_early_locks(spark, base)), out, ["date"])
    return reports.read_report_text(spark, out)


def write_by_instrument(spark: SparkSession, base: str) -> DataFrame:
    """The tick table laid out with one folder per instrument, read back with the ticks schema."""
    out = scratch_path(spark, "write_by_instrument")
    reports.write_by_instrument(read_table(spark, base, "ticks"), out)
    return reports.read_by_instrument(spark, out)


# ---------------------------------------------------------------- SQL restatements (DuckDB dialect)

CHECKED_LINES_SQL = """body AS (
  SELECT file_name, line_no, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS b FROM tick_lines),
fields AS (SELECT *, string_split(b, ',') AS f FROM body),
checked AS (
  SELECT *, CASE
    WHEN b = '' THEN 'blank'
    WHEN len(f) <> 7 THEN 'field_count'
    WHEN NOT regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(f[1] AS DATE) IS NULL THEN 'date'
    WHEN NOT regexp_full_match(f[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'time'
    WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+([.][0-9]+)?') OR NOT isfinite(TRY_CAST(f[5] AS DOUBLE)) THEN 'price'
    WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
              AND regexp_full_match(f[6], '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL
              AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS BIGINT) IS NOT NULL) THEN 'integer'
  END AS reason FROM fields)"""
TICK_LINE_REJECTS_SQL = f"WITH {CHECKED_LINES_SQL} SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
TICK_CSV_SCAN_SQL = f"""WITH {CHECKED_LINES_SQL}
SELECT file_name, line_no, CAST(f[1] AS DATE) AS date, f[2] AS code, f[3] AS time, CAST(f[4] AS INTEGER) AS dtype,
       CAST(f[5] AS DOUBLE) AS price, CAST(f[6] AS INTEGER) AS volume, CAST(f[7] AS BIGINT) AS amount
FROM checked WHERE reason IS NULL"""
TICK_QUALITY_REPORT_SQL = f"""WITH {CHECKED_LINES_SQL}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_good,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank, count(*) FILTER (WHERE reason = 'field_count') AS n_field_count,
       count(*) FILTER (WHERE reason = 'date') AS n_date, count(*) FILTER (WHERE reason = 'time') AS n_time,
       count(*) FILTER (WHERE reason = 'price') AS n_price, count(*) FILTER (WHERE reason = 'integer') AS n_integer
FROM checked GROUP BY file_name"""
LINE_COUNT_SQL = "SELECT file_name, count(*) AS n_lines FROM tick_lines GROUP BY file_name"
NET_FLOW_REPORT_SQL = f"""WITH {CHECKED_LINES_SQL},
good AS (SELECT CAST(f[1] AS DATE) AS date, f[2] AS code, CAST(f[4] AS INTEGER) AS dtype, CAST(f[7] AS BIGINT) AS amount
         FROM checked WHERE reason IS NULL),
flows AS (SELECT date, code, CAST(coalesce(sum(CASE WHEN dtype = 2 THEN amount END), 0) AS BIGINT) AS inflow,
                 CAST(coalesce(sum(CASE WHEN dtype = 1 THEN amount END), 0) AS BIGINT) AS outflow
          FROM good GROUP BY date, code)
SELECT date, code, inflow, outflow, inflow - outflow AS net,
       row_number() OVER (ORDER BY inflow - outflow DESC, date, code) AS rank,
       '((' || strftime(date, '%Y-%m-%d') || ',' || code || '),(' || inflow || ',' || outflow || ','
       || (inflow - outflow) || '))' AS line
FROM flows"""
TICK_INGEST_SQL = TICK_CSV_SCAN_SQL
DAILY_LOCK_REPORT_SQL = f"""WITH {CHECKED_LINES_SQL},
good AS (SELECT file_name, line_no, CAST(f[1] AS DATE) AS date, f[2] AS code, f[3] AS time,
                CAST(f[5] AS DOUBLE) AS price FROM checked WHERE reason IS NULL),
{tick_plans.locks_sql("good", "time, file_name, line_no")}
SELECT date, line FROM report_lines"""

SQL = {
    "tick_line_rejects": TICK_LINE_REJECTS_SQL,
    "tick_csv_scan": TICK_CSV_SCAN_SQL,
    "tick_quality_report": TICK_QUALITY_REPORT_SQL,
    "line_count": LINE_COUNT_SQL,
    "net_flow_report": NET_FLOW_REPORT_SQL,
    "tick_ingest": TICK_INGEST_SQL,
    "daily_lock_report": DAILY_LOCK_REPORT_SQL,
    "tick_stream_ingest": TICK_INGEST_SQL,
}
