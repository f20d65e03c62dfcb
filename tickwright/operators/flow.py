"""Money flow: amounts per trade side and their net, per instrument-day or per clock interval.

Side 2 is counted as inflow and side 1 as outflow; other print types add nothing but still create
their group.  Every sum is 64-bit.  All of these are hash aggregates with map-side partial sums, so
a hot instrument adds rows to many tasks' partial results rather than to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.series import clock_seconds

INFLOW_SIDE = 2
OUTFLOW_SIDE = 1
INTERVAL_SECONDS = 300


def _side_sum(side: int, dtype: str, amount: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col(dtype) == side, F.col(amount).cast("bigint"))), F.lit(0).cast("bigint"))


def flow_aggregates(dtype: str = "dtype", amount: str = "amount") -> list[Column]:
    return [_side_sum(INFLOW_SIDE, dtype, amount).alias("inflow"),
            _side_sum(OUTFLOW_SIDE, dtype, amount).alias("outflow")]


def with_net(df: DataFrame) -> DataFrame:
    return df.withColumn("net", F.col("inflow") - F.col("outflow"))


def net_flow(prints: DataFrame, keys: tuple = ("date", "code")) -> DataFrame:
    """Per group: inflow (side 2), outflow (side 1) and net = inflow - outflow."""
    return with_net(prints.groupBy(*keys).agg(*flow_aggregates()))


def event_time(date: str = "date", time: str = "time") -> Column:
    """Wall-clock event time of a print: its date plus its ``HH:mm:ss`` time, without a zone."""
    return F.timestamp_add("SECOND", clock_seconds(F.col(time)), F.col(date).cast("timestamp_ntz"))


def interval_start(date: str = "date", time: str = "time", seconds: int = INTERVAL_SECONDS) -> Column:
    """Start of the clock-aligned interval holding the print (intervals start at multiples from midnight)."""
    secs = clock_seconds(F.col(time))
    return F.timestamp_add("SECOND", secs - F.pmod(secs, F.lit(seconds)), F.col(date).cast("timestamp_ntz"))


def interval_net_flow(prints: DataFrame, seconds: int = INTERVAL_SECONDS) -> DataFrame:
    """Net flow per code and clock-aligned interval of the event time, counting every print."""
    grouped = (prints.withColumn("interval_start", interval_start(seconds=seconds))
               .groupBy("code", "interval_start").agg(*flow_aggregates()))
    return (with_net(grouped)
            .withColumn("interval_end", F.timestamp_add("SECOND", F.lit(seconds), F.col("interval_start")))
            .select("code", "interval_start", "interval_end", "inflow", "outflow", "net"))


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    The filter on ``row_number`` lets Spark keep only the top ``k`` per group in each map task
    before the shuffle (window group limit), so the shuffle carries at most ``k`` rows per group
    and task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
