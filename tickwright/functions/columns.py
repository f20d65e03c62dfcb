"""Column jobs: recovering numbers from text, timestamps from mixed formats, labels and decimals.

None of these fail a job on bad input: a value that cannot be read becomes null, and where it
matters a separate column records which step failed.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INTERVAL_MS = 300_000
# Largest epoch-millisecond value a Spark timestamp (microseconds in 64 bits) can hold.
MAX_EPOCH_MS = (2**63 - 1) // 1000


@functools.cache
def _decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII value, for ``translate``."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def parse_int(text: Column) -> Column:
    """32-bit integer of an optional sign and one or more decimal digits of any script; else null."""
    src, dst = _decimal_digits()
    ascii_text = F.translate(text, src, dst)
    return F.when(ascii_text.rlike(r"^[+-]?[0-9]+\z"), ascii_text.try_cast("int"))


def recover_numeric(df: DataFrame, text: str = "flow_text", items: str = "tags") -> DataFrame:
    """Parse ``text`` as an integer, divide it by the size of ``items`` and take its sign, never failing.

    Adds ``flow``, ``per_tag`` (truncated toward zero), ``sign`` (1 for zero and above, else -1) and
    ``error``: ``parse`` when the text is not an integer (all three null), ``divide`` when the list is
    null or empty (only ``per_tag`` null), else null.
    """
    flow = parse_int(F.col(text))
    n = F.size(F.col(items))
    usable = F.col(items).isNotNull() & (n > 0)
    return (df.withColumn("flow", flow)
            .withColumn("per_tag", F.when(usable, (F.col("flow") / n).cast("int")))
            .withColumn("sign", F.when(F.col("flow") >= 0, F.lit(1)).when(F.col("flow") < 0, F.lit(-1)))
            .withColumn("error", F.when(F.col("flow").isNull(), F.lit("parse"))
                        .when(~usable, F.lit("divide"))))


_PLAIN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_instant(text: Column) -> Column:
    """The instant in ``text``: ``yyyy-MM-dd HH:mm:ss`` in UTC, ISO-8601 with ``Z`` or an offset,
    or ASCII digits as epoch milliseconds.  Anything else, impossible dates included, gives null."""
    millis = text.try_cast("bigint")
    return (F.when(text.rlike(_PLAIN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
            .when(text.rlike(_ISO), text.try_cast("timestamp"))
            .when(text.rlike(r"^[0-9]+\z") & (millis <= MAX_EPOCH_MS), F.timestamp_millis(millis)))


def normalize_timestamps(df: DataFrame, text: str = "sent_text", millis: str = "tstamp") -> DataFrame:
    """Add ``sent_ts``, ``sent_ms``, ``sent_fmt`` (UTC text, fraction dropped) and ``tstamp_ts``.

    A ``millis`` beyond the range of timestamps gives null.  ``sent_fmt`` is formatted in the session time zone, which the jobs set to UTC.
    """
    ts = parse_instant(F.col(text))
    return (df.withColumn("sent_ts", ts)
            .withColumn("sent_ms", F.unix_millis("sent_ts"))
            .withColumn("sent_fmt", F.date_format("sent_ts", "yyyy-MM-dd HH:mm:ss"))
            .withColumn("tstamp_ts", F.when(F.col(millis).between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(F.col(millis)))))


def interval_wait(ms: Column, interval_ms: int = INTERVAL_MS) -> Column:
    """Milliseconds from ``ms`` to the next boundary aligned to ``interval_ms``; a full interval on a boundary."""
    return F.lit(interval_ms) - F.pmod(ms, F.lit(interval_ms))


def concat_strings(items: Column) -> Column:
    """The strings of an array joined in order with no separator; null elements skipped."""
    return F.array_join(items, "")


def calendar_weekday(day: Column) -> Column:
    """ISO weekday of a date, Monday 1 through Sunday 7."""
    return F.weekday(day) + 1


def lowercase_labels(df: DataFrame) -> DataFrame:
    """The columns with lower-cased labels; when two labels collide the later column is kept."""
    names = df.columns
    keep: dict[str, int] = {}
    for i, name in enumerate(names):
        keep.pop(name.lower(), None)
        keep[name.lower()] = i
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(*[F.col(f"_c{i}").alias(label) for label, i in sorted(keep.items(), key=lambda kv: kv[1])])


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Every decimal column converted to the nearest double, nulls kept, labels unchanged."""
    return df.select(*[F.col(f.name).cast("double").alias(f.name) if isinstance(f.dataType, DecimalType)
                       else F.col(f.name) for f in df.schema.fields])
