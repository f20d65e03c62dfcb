"""Cleaning the tick feed into prints.

The feed can deliver one print several times (identical rows with the same ``seq``).  Few rows are copies,
so looking for them before the shuffle would hold nearly all rows of a file split in memory and drop almost
none.  Rows are therefore dealt out by ``seq`` first, to more tasks the larger the table is, and each task
removes the copies among its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a task gets to remove copies from.
ROWS_PER_TASK = 500_000
# The same when the task goes on to group its rows, and so holds the groups besides.
GROUPED_ROWS_PER_TASK = 300_000


def finite_price(price: str = "price") -> Column:
    """True when the price is present, not NaN and not infinite."""
    p = F.col(price)
    return p.isNotNull() & ~F.isnan(p) & (F.abs(p) < F.lit(float("inf")))


def tasks_for(table: DataFrame, rows_per_task: int | None = None) -> int:
    """Number of tasks among which to deal out a table: work for every core, and ``rows_per_task`` each at most on average.

    The default is ``ROWS_PER_TASK``.  Spark counts the rows of a Parquet table from the files' footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, table.count() // (rows_per_task or ROWS_PER_TASK) + 1)


def dedup_prints(ticks: DataFrame, columns: list[str] | None = None, key: str = "seq", n_tasks: int | None = None,
                 by: tuple | None = None) -> DataFrame:
    """One row per arrival id; copies of a print are identical rows, so any copy is kept.

    With ``columns`` the job keeps only those (plus ``key``) and removes copies with ``distinct``,
    a hash aggregate on fixed columns; without, ``dropDuplicates`` on ``key`` keeps every column.
    ``n_tasks`` share the work (see ``tasks_for``), or as many as the session's shuffles have.

    Rows are dealt out by ``key``, or by the columns ``by``, in which copies agree too.  A job that goes on to group by
    those columns then needs no other shuffle, but each of its groups must be small enough for one task.
    """
    rows = ticks if columns is None else ticks.select(*dict.fromkeys([*columns, key]))
    dealt = rows.repartition(*([n_tasks] if n_tasks else []), *(by or [key]))
    return dealt.dropDuplicates([key]) if columns is None else dealt.distinct()


def valid_prints(ticks: DataFrame, columns: list[str] | None = None, price: str = "price",
                 key: str = "seq", n_tasks: int | None = None, by: tuple | None = None) -> DataFrame:
    """Distinct prints with a finite price: the input of every series and flow calculation.

    The price filter runs before the de-duplication shuffle and reaches the Parquet scan.
    """
    return dedup_prints(ticks.where(finite_price(price)), columns, key, n_tasks, by)
