"""Jobs over the instrument list and its relation to the tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import instruments as inst_ops
from tickwright.operators.prints import dedup_prints, tasks_for
from tickwright.sources.tables import read_table


def _prints(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct print (whatever its price) as ``seq, code``."""
    ticks = read_table(spark, base, "ticks")
    return dedup_prints(ticks, ["code"], n_tasks=tasks_for(ticks))


def instrument_list_scan(spark: SparkSession, base: str) -> DataFrame:
    """The instrument list as codes with the zero-based positions of their lines."""
    return inst_ops.list_ordinals(read_table(spark, base, "instruments"))


def instrument_ordinal(spark: SparkSession, base: str) -> DataFrame:
    """Each print with its code's first position in the instrument list, or -1 when unlisted."""
    return inst_ops.tick_ordinals(_prints(spark, base), read_table(spark, base, "instruments"))


def instrument_census(spark: SparkSession, base: str) -> DataFrame:
    """Per listed code: its first position, how many prints it has, and whether it traded."""
    return inst_ops.census(_prints(spark, base), read_table(spark, base, "instruments"))


# ---------------------------------------------------------------- SQL restatements (DuckDB dialect)

ORDINALS_SQL = "ordinals AS (SELECT row_number() OVER (ORDER BY list_pos) - 1 AS ordinal, code FROM instruments)"
INSTRUMENT_LIST_SCAN_SQL = f"WITH {ORDINALS_SQL} SELECT ordinal, code FROM ordinals"
INSTRUMENT_ORDINAL_SQL = f"""WITH {ORDINALS_SQL},
firsts AS (SELECT code, min(ordinal) AS ordinal FROM ordinals GROUP BY code)
SELECT t.seq, t.code, coalesce(f.ordinal, -1) AS ordinal
FROM (SELECT DISTINCT seq, code FROM ticks) t LEFT JOIN firsts f ON t.code = f.code"""
INSTRUMENT_CENSUS_SQL = f"""WITH {ORDINALS_SQL},
firsts AS (SELECT code, min(ordinal) AS ordinal FROM ordinals GROUP BY code),
counts AS (SELECT code, count(DISTINCT seq) AS n FROM ticks GROUP BY code)
SELECT f.code, f.ordinal, coalesce(c.n, 0) AS n_ticks, coalesce(c.n, 0) > 0 AS active
FROM firsts f LEFT JOIN counts c ON f.code = c.code"""

SQL = {
    "instrument_list_scan": INSTRUMENT_LIST_SCAN_SQL,
    "instrument_ordinal": INSTRUMENT_ORDINAL_SQL,
    "instrument_census": INSTRUMENT_CENSUS_SQL,
}
