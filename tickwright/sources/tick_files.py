"""Raw tick export files: headerless CSV lines, validated and parsed with built-in expressions.

A good line, after removing one trailing carriage return, has exactly seven comma-separated fields
with no white space around them::

    date (yyyy-MM-dd), code (text), time (HH:mm:ss), dtype (int), price (plain decimal), volume (int), amount (long)

Bad lines get the first failing reason, checked in this order: ``blank``, ``field_count``, ``date``,
``time``, ``price``, ``integer``.  The checks are column expressions, so validation runs inside
whole-stage code generation with no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.session import checkpoint_root

REASONS = ["blank", "field_count", "date", "time", "price", "integer"]

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_f``, the line's comma-separated fields, and ``reason``, the first failing check or null."""
    body = strip_cr(F.col(line))
    fields = F.split(body, ",", -1)
    f = [fields.getItem(i) for i in range(7)]
    date_ok = f[0].rlike(_DATE) & F.try_to_date(f[0], "yyyy-MM-dd").isNotNull()
    price_value = f[4].try_cast("double")
    price_ok = f[4].rlike(_DECIMAL) & (F.abs(price_value) < F.lit(float("inf")))
    ints_ok = (f[3].rlike(_INTEGER) & f[3].try_cast("int").isNotNull()
               & f[5].rlike(_INTEGER) & f[5].try_cast("int").isNotNull()
               & f[6].rlike(_INTEGER) & f[6].try_cast("bigint").isNotNull())
    reason = (F.when(body == "", F.lit("blank"))
              .when(F.size(fields) != 7, F.lit("field_count"))
              .when(~date_ok, F.lit("date"))
              .when(~F.coalesce(f[2].rlike(_TIME), F.lit(False)), F.lit("time"))
              .when(~F.coalesce(price_ok, F.lit(False)), F.lit("price"))
              .when(~F.coalesce(ints_ok, F.lit(False)), F.lit("integer")))
    return lines.withColumn("_f", fields).withColumn("reason", reason)


def _parsed(df: DataFrame) -> list[Column]:
    f = F.col("_f")
    return [F.to_date(f[0], "yyyy-MM-dd").alias("date"), f[1].alias("code"), f[2].alias("time"),
            f[3].cast("int").alias("dtype"), f[4].cast("double").alias("price"),
            f[5].cast("int").alias("volume"), f[6].cast("bigint").alias("amount")]


def rejects(lines: DataFrame) -> DataFrame:
    """Every bad line with ``file_name``, ``line_no``, the line as stored and its first failing reason."""
    return with_fields(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def parse_good(lines: DataFrame, fail_on_bad: bool = True) -> DataFrame:
    """Typed rows of the good lines: ``file_name, line_no, date, code, time, dtype, price, volume, amount``.

    With ``fail_on_bad`` the job stops at the first bad line it meets, naming the file and line;
    otherwise bad lines are skipped here and can be read with :func:`rejects`.
    """
    checked = with_fields(lines)
    if fail_on_bad:
        message = F.concat(F.lit("bad tick line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
                           F.lit(" ("), F.col("reason"), F.lit(")"))
        keep = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    else:
        keep = F.col("reason").isNull()
    return checked.where(keep).select("file_name", "line_no", *_parsed(checked))


def scan(lines: DataFrame, fail_on_bad: bool = True) -> tuple[DataFrame, DataFrame]:
    """The good typed rows and the rejected lines of a set of tick lines."""
    return parse_good(lines, fail_on_bad), rejects(lines)


def quality_report(lines: DataFrame) -> DataFrame:
    """Per file: all lines, good lines, and bad lines per first failing reason (counts sum to n_lines)."""
    checked = with_fields(lines)
    reason = F.col("reason")
    counts = [F.count_if(reason == r).alias(f"n_{r}") for r in REASONS]
    return checked.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"),
                                            F.count_if(reason.isNull()).alias("n_good"), *counts)


def line_count(lines: DataFrame) -> DataFrame:
    """Per file: the number of raw lines, nothing parsed."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))


def _text_files(spark: SparkSession, root: str, name_glob: str) -> DataFrame:
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", name_glob).text(root))


def _relative(path: Column, root: str) -> Column:
    root_marker = "/" + root.split("://")[-1].strip("/") + "/"
    # Paths come with escaped characters, but a plus sign is one.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.element_at(F.split(path, F.lit(f"\\Q{root_marker}\\E"), 2), -1)


def count_file_lines(spark: SparkSession, root: str, name_glob: str = "*.csv") -> DataFrame:
    """Per raw text file under ``root`` its number of lines, counted in one scan; empty files have no lines and no row."""
    lines = _text_files(spark, root, name_glob).select(_relative(F.col("_metadata.file_path"), root).alias("file_name"))
    return line_count(lines)


def read_text_lines(spark: SparkSession, root: str, name_glob: str = "*.csv") -> DataFrame:
    """Read raw text files under ``root`` as ``file_name, line_no, line``, one row per ``\n``-ended line.

    ``file_name`` is the path relative to ``root``; a carriage return before the newline stays in
    the line.  A large file is split over many tasks: each split numbers its lines locally, and a
    table with one row per split gives the line count of the earlier splits of the same file.  The
    tagged lines are checkpointed so that both reads of them see the same tags.
    """
    checkpoint_root(spark)
    raw = (_text_files(spark, root, name_glob)
           .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_mono"), F.col("value").alias("line"))
           .checkpoint(eager=True))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy("_path", "_block").agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_rows"))
              .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))))
    return (raw.join(splits, ["_path", "_block"])
            .select(_relative(F.col("_path"), root).alias("file_name"),
                    (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).alias("line_no"), "line"))
