"""Tick analytics over the stored tick table.

Each function takes a session and the folder holding the tables and returns a DataFrame; nothing is
collected.  A print is one distinct ``seq`` of ``ticks`` (re-sent copies are identical rows).  The
series, flow and interval jobs use only prints with a finite price; the de-duplication, late-print
report, calendar and single-day slice jobs take every stored row as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.operators import flow as flow_ops
from tickwright.operators import prints as print_ops
from tickwright.operators import series as series_ops
from tickwright.operators.prints import dedup_prints, finite_price, tasks_for, valid_prints
from tickwright.operators.ranking import with_row_number
from tickwright.sources.tables import read_table

# The instrument and date of the single-day slice job.
SLICE_CODE = "990001"
SLICE_DATE = "2026-03-12"
# How many instruments the per-date flow leaderboard keeps.
TOP_K = 10
# Calendar shift of the weekday job, in days.
SHIFT_DAYS = 6
# A print counts as late when it reached us more than this many seconds after its time.
LATE_AFTER_SECONDS = 60
# Length of the intervals that locks are counted in.
LOCK_INTERVAL_MINUTES = 5
# An instrument is hot on a date when it has more than this share of the date's prints, in percent.
HOT_PERCENT = 5
# Relative accuracy settings of the approximate jobs.
QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


# Columns each family of jobs needs from a print.
SERIES_COLUMNS = ["date", "code", "time", "seq", "price"]
FLOW_COLUMNS = ["date", "code", "seq", "dtype", "amount"]
INTERVAL_COLUMNS = ["date", "code", "time", "seq", "dtype", "amount"]
ARRAY_COLUMNS = ["date", "code", "time", "seq", "dtype", "price", "volume", "amount"]


def prints(spark: SparkSession, base: str, columns: list[str] | None = None, by: tuple | None = None) -> DataFrame:
    """Distinct prints with a finite price, limited to ``columns`` when given; for ``by`` see ``dedup_prints``."""
    ticks = read_table(spark, base, "ticks")
    n_tasks = tasks_for(ticks, print_ops.GROUPED_ROWS_PER_TASK if by else None)
    return valid_prints(ticks, columns, n_tasks=n_tasks, by=by)


def stored_once(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct prints whatever their price, limited to ``columns`` when given."""
    ticks = read_table(spark, base, "ticks")
    return dedup_prints(ticks, columns, n_tasks=tasks_for(ticks))


def hot_series(spark: SparkSession, base: str, threshold: int | None = None) -> list[str]:
    """Series with enough stored rows to be split over many tasks (counted on the raw table)."""
    return series_ops.find_hot_series(read_table(spark, base, "ticks"), threshold=threshold)


def large_series(spark: SparkSession, base: str) -> list[str]:
    """Series with more stored rows than a task should get that groups its rows."""
    return hot_series(spark, base, print_ops.GROUPED_ROWS_PER_TASK)


def stored_prints(spark: SparkSession, base: str) -> DataFrame:
    """The series columns of all stored rows with a finite price, copies included."""
    return read_table(spark, base, "ticks").where(finite_price()).select(*SERIES_COLUMNS)


def annotated(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid prints with their series columns (position, close, runs)."""
    return series_ops.annotate(stored_prints(spark, base), hot=hot_series(spark, base), copies=True)


def lock_records(spark: SparkSession, base: str, large: list[str] | None = None) -> DataFrame:
    """Per series: when its price settled on the close, and the minutes from the open (capped).

    With ``large`` (see ``large_series``) the other series are dealt out as in ``by_series``, so a job that joins
    the results of both shuffles the prints once and reads them twice.
    """
    if large is None:
        return series_ops.lock_records(stored_prints(spark, base), hot=hot_series(spark, base), copies=True)
    n_tasks = tasks_for(read_table(spark, base, "ticks"), print_ops.GROUPED_ROWS_PER_TASK)
    return series_ops.lock_records(stored_prints(spark, base), hot=large, copies=True, n_tasks=n_tasks)


def daily_early_locks(spark: SparkSession, base: str) -> DataFrame:
    """Per date, the instruments that settled on their closing price before 11:30, sorted by code."""
    return series_ops.early_lock_report(lock_records(spark, base))


def closing_price(spark: SparkSession, base: str) -> DataFrame:
    """Every print with its position in its series and the series' closing price."""
    return (annotated(spark, base)
            .select("seq", "date", "code", "time", "price", "pos", "close_price"))


def ticks_at_close(spark: SparkSession, base: str) -> DataFrame:
    """Prints within the tolerance of their series' closing price."""
    return (annotated(spark, base).where("at_close")
            .select("seq", "date", "code", "time", "pos", "price"))


def close_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive at-close prints in every series."""
    runs = series_ops.close_runs(annotated(spark, base))
    return runs.select("date", "code", "start_pos", "end_pos", "n_ticks", "start_time")


def longest_close_run(spark: SparkSession, base: str) -> DataFrame:
    """Per series, the at-close run with the most prints, the latest winning a tie."""
    runs = series_ops.close_runs(annotated(spark, base))
    return series_ops.longest_close_run(runs)


def by_series(spark: SparkSession, base: str, columns: list[str], reduce: Callable[[DataFrame], DataFrame], large: list[str]) -> DataFrame:
    """``reduce`` applied to the distinct prints of each series, which are shuffled once, by series.

    Only for the series named ``large`` (see ``large_series``) are copies removed by many tasks first.
    """
    if len(large) > series_ops.MAX_ROUTED_SERIES:
        return reduce(prints(spark, base, columns))
    whole = prints(spark, base, columns, by=series_ops.TICK_SERIES.keys)
    if not large:
        return reduce(whole)
    is_large = series_ops.in_series(large)
    return reduce(whole.where(~is_large)).unionByName(reduce(prints(spark, base, columns).where(is_large)))


def tick_series(spark: SparkSession, base: str) -> DataFrame:
    """Each instrument-day gathered into one time-ordered array of prints."""
    return by_series(spark, base, ARRAY_COLUMNS, series_ops.series_arrays, large_series(spark, base))


def tick_price_change(spark: SparkSession, base: str) -> DataFrame:
    """Absolute price change from the previous print of the series, for every print but the first."""
    return (annotated(spark, base).where(F.col("pos") > 0)
            .select("seq", "date", "code", "pos", F.abs(F.col("price") - F.col("prev_price")).alias("change")))


def tick_day_slice(spark: SparkSession, base: str, code: str = SLICE_CODE, date: str = SLICE_DATE) -> DataFrame:
    """Every stored row of one instrument on one date, unchanged; both filters reach the Parquet scan."""
    ticks = read_table(spark, base, "ticks")
    return ticks.where((F.col("code") == F.lit(code)) & (F.col("date") == F.lit(date).cast("date")))


def locks_by_date(spark: SparkSession, base: str) -> DataFrame:
    """Lock records numbered and returned in date, then code order."""
    numbered = with_row_number(lock_records(spark, base), [F.col("date"), F.col("code")], "row_no")
    return numbered.select("row_no", "date", "code", "lock_time", "lock_minutes")


def net_flow(spark: SparkSession, base: str) -> DataFrame:
    """Per instrument-day: inflow (side 2), outflow (side 1) and their net."""
    return flow_ops.net_flow(prints(spark, base, FLOW_COLUMNS))


def net_flow_ranking(spark: SparkSession, base: str) -> DataFrame:
    """All instrument-day flow records ranked by net flow, largest first, ties by date then code."""
    ranked = with_row_number(net_flow(spark, base), [F.col("net").desc(), F.col("date"), F.col("code")], "rank")
    return ranked.select("rank", "date", "code", "inflow", "outflow", "net")


def net_flow_top_per_date(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` instruments with the largest net flow on each date."""
    top = flow_ops.top_per_group(net_flow(spark, base), "date", [F.col("net").desc(), F.col("code")], k)
    return top.select("date", F.col("rank").cast("int").alias("rank"), "code", "inflow", "outflow", "net")


def daily_flow_totals(spark: SparkSession, base: str) -> DataFrame:
    """Market-wide flow per date, summed over instruments."""
    return (net_flow(spark, base).groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_codes"), F.sum("inflow").alias("inflow"),
                 F.sum("outflow").alias("outflow"), F.sum("net").alias("net")))


def locks_with_net_flow(spark: SparkSession, base: str) -> DataFrame:
    """Each early lock of the daily report with the instrument's net flow that day."""
    valid = prints(spark, base, sorted(set(SERIES_COLUMNS) | set(FLOW_COLUMNS)))
    early = (series_ops.lock_records(valid, hot=hot_series(spark, base))
             .where(F.col("lock_minutes") < series_ops.CAP_MINUTES))
    return (early.join(flow_ops.net_flow(valid), ["date", "code"])
            .select("date", "code", "lock_time", "lock_minutes", "inflow", "outflow", "net"))


def instrument_lock_history(spark: SparkSession, base: str) -> DataFrame:
    """Per instrument over all dates: days traded, early locks, locks at the open, mean early minutes.

    Early lock minutes are whole seconds over 60, so their mean is taken as total seconds over
    sixty times the count: one rounding of the exact mean, whatever the order rows are summed in.
    """
    minutes = F.col("lock_minutes")
    early = minutes < series_ops.CAP_MINUTES
    n_early = F.count_if(early)
    early_secs = F.sum(F.when(early, F.round(minutes * 60).cast("bigint")))
    mean = F.when(n_early > 0, early_secs.cast("double") / (n_early * 60).cast("double"))
    return (lock_records(spark, base).groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_days"), n_early.alias("n_early"),
                 F.count_if(minutes == 0.0).alias("n_open"), mean.alias("avg_early_minutes")))


def early_lock_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Streaks of consecutive trading dates on which an instrument locked early.

    Trading dates are numbered by a window over the distinct dates, a table bounded by the
    calendar; the numbering is broadcast to the lock records.  Streaks are gaps-and-islands per
    code, whose window holds at most one row per trading date.
    """
    locks = lock_records(spark, base)
    # a date with a valid print has a series, so its locks needn't be computed to know it
    dates = read_table(spark, base, "ticks").where(finite_price()).select("date").distinct()
    numbered = dates.withColumn("_day", F.row_number().over(Window.orderBy("date")))
    early = (locks.where(F.col("lock_minutes") < series_ops.CAP_MINUTES)
             .join(F.broadcast(numbered), "date"))
    per_code = Window.partitionBy("code").orderBy("_day")
    streak = F.col("_day") - F.row_number().over(per_code)
    return (early.withColumn("_streak", streak).groupBy("code", "_streak")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.count(F.lit(1)).alias("n_days"))
            .drop("_streak"))


def lock_time_by_interval(spark: SparkSession, base: str, minutes: int = LOCK_INTERVAL_MINUTES) -> DataFrame:
    """Per date and interval of the morning session: series that locked in it, and that had locked by its end.

    Every interval of a date with prints has a row.  Locks before the open count in the first interval.
    """
    ends = range(minutes, int(series_ops.CAP_MINUTES) + 1, minutes)
    locked = F.array(*[F.count_if(F.col("lock_minutes") < end) for end in ends])
    per_date = lock_records(spark, base).groupBy("date").agg(F.count(F.lit(1)).alias("n_series"), locked.alias("_locked"))
    opened = F.timestamp_add("SECOND", series_ops.clock_seconds(F.lit(series_ops.OPEN_TIME)), F.col("date").cast("timestamp_ntz"))
    start = F.timestamp_add("MINUTE", F.col("_at") * minutes, opened)
    before = F.coalesce(F.get("_locked", F.col("_at") - 1), F.lit(0))
    return (per_date.select("date", "n_series", "_locked", F.posexplode("_locked").alias("_at", "n_locked"))
            .select(start.alias("interval_start"), F.timestamp_add("MINUTE", F.lit(minutes), start).alias("interval_end"),
                    "n_series", (F.col("n_locked") - before).alias("n_new"), "n_locked"))


def hot_series_report(spark: SparkSession, base: str, percent: int = HOT_PERCENT) -> DataFrame:
    """Instrument-days with more than ``percent`` of their date's prints, whatever the prints' prices."""
    series = stored_once(spark, base, ["date", "code"]).groupBy("date", "code").agg(F.count(F.lit(1)).alias("n_prints"))
    # one row per instrument and date is left here
    day = series.withColumn("day_prints", F.sum("n_prints").over(Window.partitionBy("date")))
    return (day.where(100 * F.col("n_prints") > percent * F.col("day_prints"))
            .withColumn("share", F.col("n_prints").cast("double") / F.col("day_prints")))


def tick_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The tick feed with replayed copies removed: one row per arrival id, nothing else changed."""
    return stored_once(spark, base)


def late_tick_report(spark: SparkSession, base: str, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per date: prints, prints received late, prints without a receive time, and the worst delay."""
    ticks = stored_once(spark, base, ["date", "time", "recv_ts"])
    delay = F.timestamp_diff("MICROSECOND", flow_ops.event_time(), F.col("recv_ts")).cast("double") / F.lit(1e6)
    return (ticks.withColumn("_delay", delay).groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_prints"), F.count_if(F.col("_delay") > late_after).alias("n_late"),
                 F.count_if(F.col("recv_ts").isNull()).alias("n_unknown"), F.max("_delay").alias("max_delay_s")))


def approx_lock_minutes_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per date: number of series and approximate median and 90th percentile of lock minutes."""
    q = F.percentile_approx("lock_minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    return (lock_records(spark, base).groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_series"), q.alias("_q"))
            .select("date", "n_series", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_active_instruments(spark: SparkSession, base: str) -> DataFrame:
    """Per five-minute interval: exact prints and approximate distinct instruments (HyperLogLog++).

    Prints are first counted per ``(interval, code)`` -- at most one row per instrument and
    interval -- and those pairs are gathered by interval, so each interval builds one sketch
    instead of one partial sketch per task.
    """
    pairs = (prints(spark, base, ["date", "code", "time", "seq"]).withColumn("interval_start", flow_ops.interval_start())
             .groupBy("interval_start", "code").agg(F.count(F.lit(1)).alias("_n"))
             .repartition("interval_start"))
    return pairs.groupBy("interval_start").agg(F.sum("_n").alias("n_prints"),
                                               F.approx_count_distinct("code", DISTINCT_RSD).alias("n_codes"))


def interval_net_flow(spark: SparkSession, base: str) -> DataFrame:
    """Net flow per instrument and clock-aligned five-minute interval, counting every print."""
    return flow_ops.interval_net_flow(prints(spark, base, INTERVAL_COLUMNS))


def late_prints(spark: SparkSession, base: str, late_minutes: int = 30) -> DataFrame:
    """Prints the five-minute flow stream sets aside as late: no receive time, or received more than
    ``late_minutes`` after the end of their interval."""
    valid = prints(spark, base, ["date", "code", "time", "seq", "dtype", "price", "amount", "recv_ts"])
    end = F.timestamp_add("SECOND", F.lit(flow_ops.INTERVAL_SECONDS), flow_ops.interval_start())
    late = F.col("recv_ts").isNull() | (F.col("recv_ts") > F.timestamp_add("MINUTE", F.lit(late_minutes), end))
    return (valid.withColumn("interval_start", flow_ops.interval_start()).where(late)
            .select("seq", "date", "code", "time", "interval_start", "recv_ts", "dtype", "amount"))


def calendar_shift(spark: SparkSession, base: str, days: int = SHIFT_DAYS) -> DataFrame:
    """Each distinct trading date shifted by ``days``, with the ISO weekday (Monday 1) of the result."""
    shifted = F.date_add(F.col("date"), days)
    return (read_table(spark, base, "ticks").select("date").distinct()
            .select("date", shifted.alias("shifted"), (F.weekday(shifted) + 1).alias("iso_weekday")))


# ---------------------------------------------------------------- SQL restatements (DuckDB dialect)
# Plain SQL over the tables, with whole-series windows, that states what the jobs above return;
# the tests compare the jobs with these.

PRINTS_SQL = """prints AS (
  SELECT DISTINCT date, code, time, seq, dtype, price, volume, amount FROM ticks
  WHERE price IS NOT NULL AND isfinite(price))"""

LOCKS_SQL_TEMPLATE = """positioned AS (
  SELECT *, row_number() OVER (PARTITION BY date, code ORDER BY {order}) - 1 AS pos,
         last_value(price) OVER (PARTITION BY date, code ORDER BY {order}
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS close_price
  FROM {source}),
at_close AS (
  SELECT *, pos - row_number() OVER (PARTITION BY date, code ORDER BY pos) AS grp
  FROM positioned WHERE abs(price - close_price) < 0.001),
runs AS (
  SELECT date, code, min(pos) AS start_pos, max(pos) AS end_pos, count(*) AS n_ticks, arg_min(time, pos) AS start_time
  FROM at_close GROUP BY date, code, grp),
longest AS (
  SELECT date, code, start_pos, n_ticks, start_time FROM (
    SELECT *, row_number() OVER (PARTITION BY date, code ORDER BY n_ticks DESC, start_pos DESC) AS r FROM runs)
  WHERE r = 1),
locks AS (
  SELECT date, code,
         CASE WHEN start_pos = 0 THEN '09:30:00' WHEN m > 120 THEN '11:30:00' ELSE start_time END AS lock_time,
         CASE WHEN start_pos = 0 THEN 0.0::DOUBLE WHEN m > 120 THEN 120.0::DOUBLE ELSE m END AS lock_minutes
  FROM (SELECT *, CAST(CAST(substr(start_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(start_time, 4, 2) AS INTEGER) * 60
                       + CAST(substr(start_time, 7, 2) AS INTEGER) - 34200 AS DOUBLE) / 60 AS m FROM longest)),
report_lines AS (
  SELECT date, '(' || strftime(date, '%Y-%m-%d') || ',List('
         || coalesce(string_agg('(' || code || ',' || lock_time || ',' || CAST(lock_minutes AS VARCHAR) || ')', ', '
                                ORDER BY code) FILTER (WHERE lock_minutes < 120), '') || '))' AS line
  FROM locks GROUP BY date)"""


def locks_sql(source: str, order: str) -> str:
    """The lock-time CTE chain (positioned, at_close, runs, longest, locks, report_lines) over ``source``."""
    return LOCKS_SQL_TEMPLATE.format(source=source, order=order)


SERIES_SQL = PRINTS_SQL + ",\n" + locks_sql("prints", "time, seq") + """,
flows AS (
  SELECT date, code, CAST(coalesce(sum(CASE WHEN dtype = 2 THEN amount END), 0) AS BIGINT) AS inflow,
         CAST(coalesce(sum(CASE WHEN dtype = 1 THEN amount END), 0) AS BIGINT) AS outflow
  FROM prints GROUP BY date, code)"""

LOCK_TIME_SQL = f"WITH {SERIES_SQL} SELECT date, code, lock_time, lock_minutes FROM locks"
CLOSING_PRICE_SQL = f"WITH {SERIES_SQL} SELECT seq, date, code, time, price, pos, close_price FROM positioned"
TICKS_AT_CLOSE_SQL = f"WITH {SERIES_SQL} SELECT seq, date, code, time, pos, price FROM at_close"
CLOSE_RUNS_SQL = f"WITH {SERIES_SQL} SELECT date, code, start_pos, end_pos, n_ticks, start_time FROM runs"
LONGEST_CLOSE_RUN_SQL = f"WITH {SERIES_SQL} SELECT date, code, start_pos, n_ticks, start_time FROM longest"
TICK_PRICE_CHANGE_SQL = f"""WITH {SERIES_SQL}
SELECT seq, date, code, pos, abs(price - lag(price) OVER (PARTITION BY date, code ORDER BY pos)) AS change
FROM positioned QUALIFY pos > 0"""
LOCKS_BY_DATE_SQL = f"""WITH {SERIES_SQL}
SELECT row_number() OVER (ORDER BY date, code) AS row_no, date, code, lock_time, lock_minutes FROM locks"""
NET_FLOW_SQL = f"WITH {SERIES_SQL} SELECT date, code, inflow, outflow, inflow - outflow AS net FROM flows"
NET_FLOW_RANKING_SQL = f"""WITH {SERIES_SQL}
SELECT row_number() OVER (ORDER BY inflow - outflow DESC, date, code) AS rank, date, code, inflow, outflow,
       inflow - outflow AS net FROM flows"""
NET_FLOW_TOP_PER_DATE_SQL = f"""WITH {SERIES_SQL}
SELECT date, CAST(rank AS INTEGER) AS rank, code, inflow, outflow, net FROM (
  SELECT *, inflow - outflow AS net,
         row_number() OVER (PARTITION BY date ORDER BY inflow - outflow DESC, code) AS rank FROM flows)
WHERE rank <= {TOP_K}"""
DAILY_FLOW_TOTALS_SQL = f"""WITH {SERIES_SQL}
SELECT date, count(*) AS n_codes, CAST(sum(inflow) AS BIGINT) AS inflow, CAST(sum(outflow) AS BIGINT) AS outflow,
       CAST(sum(inflow - outflow) AS BIGINT) AS net FROM flows GROUP BY date"""
LOCKS_WITH_NET_FLOW_SQL = f"""WITH {SERIES_SQL}
SELECT l.date, l.code, lock_time, lock_minutes, inflow, outflow, inflow - outflow AS net
FROM locks l JOIN flows f ON l.date = f.date AND l.code = f.code WHERE lock_minutes < 120"""
INSTRUMENT_LOCK_HISTORY_SQL = f"""WITH {SERIES_SQL}
SELECT code, count(*) AS n_days, count(*) FILTER (WHERE lock_minutes < 120) AS n_early,
       count(*) FILTER (WHERE lock_minutes = 0) AS n_open,
       CAST(sum(CAST(round(lock_minutes * 60) AS BIGINT)) FILTER (WHERE lock_minutes < 120) AS DOUBLE)
         / CAST(count(*) FILTER (WHERE lock_minutes < 120) * 60 AS DOUBLE) AS avg_early_minutes
FROM locks GROUP BY code"""
EARLY_LOCK_STREAKS_SQL = f"""WITH {SERIES_SQL},
days AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM prints)),
early AS (SELECT l.code, l.date, d.day FROM locks l JOIN days d ON l.date = d.date WHERE lock_minutes < 120)
SELECT code, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days
FROM (SELECT *, day - row_number() OVER (PARTITION BY code ORDER BY day) AS streak FROM early)
GROUP BY code, streak"""
LOCK_TIME_BY_INTERVAL_SQL = f"""WITH {SERIES_SQL},
slots AS (SELECT date, slot FROM (SELECT DISTINCT date FROM locks), range(24) AS r(slot)),
numbered AS (SELECT date, CASE WHEN lock_minutes < 120 THEN greatest(0, floor(lock_minutes / 5)) END AS slot FROM locks)
SELECT s.date::TIMESTAMP + to_minutes(570 + 5 * s.slot) AS interval_start,
       s.date::TIMESTAMP + to_minutes(575 + 5 * s.slot) AS interval_end, count(*) AS n_series,
       count(*) FILTER (WHERE n.slot = s.slot) AS n_new, count(*) FILTER (WHERE n.slot <= s.slot) AS n_locked
FROM slots s JOIN numbered n ON s.date = n.date GROUP BY s.date, s.slot"""
HOT_SERIES_REPORT_SQL = """WITH series AS (SELECT date, code, count(DISTINCT seq) AS n_prints FROM ticks GROUP BY date, code),
days AS (SELECT date, count(DISTINCT seq) AS day_prints FROM ticks GROUP BY date)
SELECT date, code, n_prints, day_prints, n_prints / day_prints AS share
FROM series JOIN days USING (date) WHERE 20 * n_prints > day_prints"""
TICK_DEDUP_SQL = "SELECT DISTINCT * FROM ticks"
LATE_TICK_REPORT_SQL = """WITH t AS (
  SELECT DISTINCT date, time, seq, recv_ts FROM ticks),
d AS (SELECT *, (epoch_us(recv_ts) - epoch_us(date::TIMESTAMP) - (CAST(substr(time, 1, 2) AS BIGINT) * 3600
                + CAST(substr(time, 4, 2) AS BIGINT) * 60 + CAST(substr(time, 7, 2) AS BIGINT)) * 1000000) / 1e6 AS delay
      FROM t)
SELECT date, count(*) AS n_prints, count(*) FILTER (WHERE delay > 60) AS n_late,
       count(*) FILTER (WHERE recv_ts IS NULL) AS n_unknown, max(delay) AS max_delay_s
FROM d GROUP BY date"""
TICK_DAY_SLICE_SQL = f"SELECT * FROM ticks WHERE code = '{SLICE_CODE}' AND date = DATE '{SLICE_DATE}'"
CALENDAR_SHIFT_SQL = f"""SELECT date, CAST(date + INTERVAL {SHIFT_DAYS} DAY AS DATE) AS shifted,
       CAST(isodow(date + INTERVAL {SHIFT_DAYS} DAY) AS INTEGER) AS iso_weekday
FROM (SELECT DISTINCT date FROM ticks)"""
INTERVAL_NET_FLOW_SQL = f"""WITH {PRINTS_SQL},
i AS (SELECT *, date::TIMESTAMP + to_seconds(secs - secs % 300) AS interval_start
      FROM (SELECT *, CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60
                      + CAST(substr(time, 7, 2) AS INTEGER) AS secs FROM prints))
SELECT code, interval_start, interval_start + INTERVAL 5 MINUTE AS interval_end,
       CAST(coalesce(sum(CASE WHEN dtype = 2 THEN amount END), 0) AS BIGINT) AS inflow,
       CAST(coalesce(sum(CASE WHEN dtype = 1 THEN amount END), 0) AS BIGINT) AS outflow,
       CAST(coalesce(sum(CASE WHEN dtype = 2 THEN amount END), 0) - coalesce(sum(CASE WHEN dtype = 1 THEN amount END), 0)
            AS BIGINT) AS net
FROM i GROUP BY code, interval_start"""

REPORT_TEXT_SINK_SQL = f"WITH {SERIES_SQL} SELECT date, line FROM report_lines"

PRINT_INTERVALS_SQL = PRINTS_SQL.replace("amount FROM ticks", "amount, recv_ts FROM ticks") + """,
intervals AS (
  SELECT *, date::TIMESTAMP + to_seconds(secs - secs % 300) AS interval_start
  FROM (SELECT *, CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60
                  + CAST(substr(time, 7, 2) AS INTEGER) AS secs FROM prints)),
flagged AS (
  SELECT *, recv_ts IS NULL OR recv_ts > interval_start + INTERVAL 35 MINUTE AS late FROM intervals)"""
LATE_PRINTS_SQL = f"""WITH {PRINT_INTERVALS_SQL}
SELECT seq, date, code, time, interval_start, recv_ts, dtype, amount FROM flagged WHERE late"""
INTERVAL_NET_FLOW_STREAM_SQL = f"""WITH {PRINT_INTERVALS_SQL}
SELECT code, interval_start, interval_start + INTERVAL 5 MINUTE AS interval_end,
       CAST(coalesce(sum(CASE WHEN dtype = 2 THEN amount END), 0) AS BIGINT) AS inflow,
       CAST(coalesce(sum(CASE WHEN dtype = 1 THEN amount END), 0) AS BIGINT) AS outflow,
       CAST(coalesce(sum(CASE WHEN dtype = 2 THEN amount END), 0) - coalesce(sum(CASE WHEN dtype = 1 THEN amount END), 0)
            AS BIGINT) AS net
FROM flagged WHERE NOT late GROUP BY code, interval_start"""
WRITE_BY_INSTRUMENT_SQL = "SELECT * FROM ticks"

SQL = {
    "late_prints": LATE_PRINTS_SQL,
    "interval_net_flow_stream": INTERVAL_NET_FLOW_STREAM_SQL,
    "write_by_instrument": WRITE_BY_INSTRUMENT_SQL,
    "lock_time": LOCK_TIME_SQL,
    "report_text_sink": REPORT_TEXT_SINK_SQL,
    "closing_price": CLOSING_PRICE_SQL,
    "ticks_at_close": TICKS_AT_CLOSE_SQL,
    "close_runs": CLOSE_RUNS_SQL,
    "longest_close_run": LONGEST_CLOSE_RUN_SQL,
    "tick_price_change": TICK_PRICE_CHANGE_SQL,
    "locks_by_date": LOCKS_BY_DATE_SQL,
    "net_flow": NET_FLOW_SQL,
    "net_flow_ranking": NET_FLOW_RANKING_SQL,
    "net_flow_top_per_date": NET_FLOW_TOP_PER_DATE_SQL,
    "daily_flow_totals": DAILY_FLOW_TOTALS_SQL,
    "locks_with_net_flow": LOCKS_WITH_NET_FLOW_SQL,
    "instrument_lock_history": INSTRUMENT_LOCK_HISTORY_SQL,
    "early_lock_streaks": EARLY_LOCK_STREAKS_SQL,
    "lock_time_by_interval": LOCK_TIME_BY_INTERVAL_SQL,
    "hot_series_report": HOT_SERIES_REPORT_SQL,
    "tick_dedup": TICK_DEDUP_SQL,
    "late_tick_report": LATE_TICK_REPORT_SQL,
    "tick_day_slice": TICK_DAY_SLICE_SQL,
    "calendar_shift": CALENDAR_SHIFT_SQL,
    "interval_net_flow": INTERVAL_NET_FLOW_SQL,
}
