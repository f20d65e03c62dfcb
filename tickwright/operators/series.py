"""Time-series analytics on instrument-day series, with hot series split over many tasks.

A series is every print of one ``(date, code)``, ordered by ``time`` text and then by arrival
(``seq``).  The questions asked of a series are positional -- a print's position, the last price,
runs of consecutive prints at that price.  A window partitioned by series answers them in one task
per series, which is right for ordinary series but would leave one straggler holding a hot series
(one instrument can carry a large share of all prints).

So series are routed by size.  A count per series (a hash aggregate with partial counts) finds the
hot ones, those with more than ``HOT_SERIES_PRINTS`` prints, bringing back at most
``MAX_ROUTED_SERIES + 1`` names.  Ordinary series take the plain per-series window; when there are
more hot series than can be named, every series takes the bucket plan.  A hot series is
cut into *buckets* of ``(time, seq >> BLOCK_BITS)`` -- at most 2**20 prints each, ordered like the
series and spread over all tasks by hash -- and each positional question becomes a prefix
computation in two levels: a window inside each bucket, and a window over the bucket summaries of
the series (one row per distinct second and seq block, small even for the hottest instrument).
The hot prints are shuffled once, by bucket; both bucket summaries are aggregated from that same
partitioning, and the joins that bring the prefixes back are co-partitioned.  Routing only changes
speed, never results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket width in arrival ids inside a hot series: a bucket holds at most this many prints.
BLOCK_BITS = 20
# Series with more prints than this are split into buckets; all others are one bucket each.
HOT_SERIES_PRINTS = 1 << 20
# Largest list of hot series routed by name; with more, every series takes the bucket plan (then
# most series are large, and their buckets hold many prints each).
MAX_ROUTED_SERIES = 10_000
# Two prices count as equal to the closing price when they differ by less than this.
DEFAULT_TOLERANCE = 0.001
# The session open from which lock minutes are counted, and the cap on those minutes.
OPEN_TIME = "09:30:00"
CAP_MINUTES = 120.0


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns identify a series, order its prints and hold the price and clock time.

    The last ``order`` column must be an integral column that is unique within the others, such as an
    arrival id or a line number; it decides between prints at the same time and sets the buckets.
    """

    keys: tuple = ("date", "code")
    order: tuple = ("time", "seq")
    price: str = "price"
    time: str = "time"


TICK_SERIES = SeriesSpec()
SERIES_TAG_SEPARATOR = "\u0001"


def _series_tag(keys) -> Column:
    return F.concat_ws(SERIES_TAG_SEPARATOR, *[F.col(k).cast("string") for k in keys])


def in_series(tags: list[str], spec: SeriesSpec = TICK_SERIES) -> Column:
    """True for the rows of the series with these tags (see :func:`find_hot_series`)."""
    return _series_tag(spec.keys).isin(tags)


def find_hot_series(df: DataFrame, spec: SeriesSpec = TICK_SERIES, threshold: int | None = None) -> list[str]:
    """Tags of the series of ``df`` with more than ``threshold`` rows (default ``HOT_SERIES_PRINTS``).

    A hash aggregate with map-side partial counts; at most ``MAX_ROUTED_SERIES + 1`` tags are brought
    to the driver, enough to tell whether the hot series can be routed by name.
    """
    threshold = HOT_SERIES_PRINTS if threshold is None else threshold
    counts = df.groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold)
    # at most one more than can be routed by name is ever brought back
    tags = counts.select(_series_tag(spec.keys).alias("_t")).limit(MAX_ROUTED_SERIES + 1)
    return [r["_t"] for r in tags.collect()]


def annotate(prints: DataFrame, spec: SeriesSpec = TICK_SERIES, tolerance: float = DEFAULT_TOLERANCE,
             hot: list[str] | None = None, copies: bool = False, n_tasks: int | None = None) -> DataFrame:
    """Add series columns to every print.

    Added columns: ``pos`` (zero-based position in the series), ``close_price`` (price of the
    series' last print), ``at_close`` (``|price - close_price| < tolerance`` in double arithmetic),
    ``prev_price`` (price of the print at ``pos - 1``, null at position 0) and ``_island`` (for
    at-close prints: the position of the nearest earlier print that is not at the close, or -1;
    equal values mark one run of consecutive at-close prints).

    ``hot`` lists the series to split over many tasks (see :func:`find_hot_series`); by default it is
    computed from ``prints``.  Ordinary series take a per-series window, hot series the bucket plan.

    With ``copies``, ``prints`` may hold identical rows, of which one counts.  Ordinary series drop them
    where they are neighbours, in the sorted series, which saves a shuffle; hot series drop them before their shuffle.

    Ordinary series are dealt out to ``n_tasks``, or to as many as the session's shuffles have.
    """
    if hot is None:
        hot = find_hot_series(prints, spec)

    def by_series(rows: DataFrame) -> DataFrame:
        rows = rows.repartition(n_tasks, *spec.keys) if n_tasks else rows
        return _annotate_by_series(_without_neighbour_copies(rows, spec) if copies else rows, spec, tolerance)

    def by_bucket(rows: DataFrame) -> DataFrame:
        return _annotate_by_bucket(rows.distinct() if copies else rows, spec, tolerance)

    if not hot:
        return by_series(prints)
    if len(hot) > MAX_ROUTED_SERIES:
        return by_bucket(prints)
    is_hot = in_series(hot, spec)
    return by_series(prints.where(~is_hot)).unionByName(by_bucket(prints.where(is_hot)))


def _without_neighbour_copies(prints: DataFrame, spec: SeriesSpec) -> DataFrame:
    """One of each set of identical rows.  The later windows of the series reuse this one's shuffle and sort."""
    others = [c for c in prints.columns if c not in (*spec.keys, *spec.order)]
    w = Window.partitionBy(*spec.keys).orderBy(*spec.order, *others)
    copy = F.row_number().over(w) > 1
    for c in (*spec.order, *others):
        copy = copy & F.lag(c).over(w).eqNullSafe(F.col(c))
    return prints.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")


def _marks(df: DataFrame, spec: SeriesSpec, tolerance: float, upto: Window) -> DataFrame:
    return (df.withColumn("at_close", F.abs(F.col(spec.price) - F.col("close_price")) < F.lit(tolerance))
            .withColumn("_break", F.when(~F.col("at_close"), F.col("pos")))
            .withColumn("_last_break", F.max("_break").over(upto)))


def _annotate_by_series(prints: DataFrame, spec: SeriesSpec, tolerance: float) -> DataFrame:
    """One window per series: the plan for series small enough for one task."""
    w = Window.partitionBy(*spec.keys).orderBy(*spec.order)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    positioned = (prints.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint"))
                  .withColumn("close_price", F.last(spec.price).over(whole))
                  .withColumn("prev_price", F.lag(spec.price).over(w)))
    return (_marks(positioned, spec, tolerance, upto)
            .withColumn("_island", F.coalesce("_last_break", F.lit(-1).cast("bigint")))
            .drop("_break", "_last_break"))


def _annotate_by_bucket(prints: DataFrame, spec: SeriesSpec, tolerance: float) -> DataFrame:
    """Two-level prefix plan over buckets of ``(series, lead order values, last order value >> BLOCK_BITS)``."""
    keys = list(spec.keys)
    lead = list(spec.order[:-1])
    last = spec.order[-1]
    bkey = [*keys, *lead, "_blk"]
    by_bucket = prints.withColumn("_blk", F.shiftright(F.col(last), BLOCK_BITS)).repartition(*bkey)

    series_w = Window.partitionBy(*keys).orderBy(*lead, "_blk")
    before = series_w.rowsBetween(Window.unboundedPreceding, -1)
    whole = series_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    buckets = (by_bucket.groupBy(*bkey)
               .agg(F.count(F.lit(1)).alias("_n"), F.max_by(spec.price, last).alias("_bucket_last"))
               .select(*bkey,
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                       F.last("_bucket_last").over(whole).alias("close_price"),
                       F.lag("_bucket_last").over(series_w).alias("_prev_bucket_last")))

    inner = Window.partitionBy(*bkey).orderBy(last)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Left joins: every print has its bucket, and no null filters are inferred into one branch,
    # so both bucket passes reuse the single shuffle of the prints.
    positioned = (by_bucket.join(buckets, bkey, "left")
                  .withColumn("pos", F.col("_offset") + F.row_number().over(inner) - 1)
                  .withColumn("prev_price", F.coalesce(F.lag(spec.price).over(inner), F.col("_prev_bucket_last"))))
    marked = _marks(positioned, spec, tolerance, upto)
    breaks = (marked.groupBy(*bkey).agg(F.max("_break").alias("_bucket_break"))
              .select(*bkey, F.max("_bucket_break").over(before).alias("_prior_break")))
    return (marked.join(breaks, bkey, "left")
            .withColumn("_island", F.coalesce("_last_break", "_prior_break", F.lit(-1).cast("bigint")))
            .drop("_blk", "_offset", "_prev_bucket_last", "_break", "_last_break", "_prior_break"))


def close_runs(annotated: DataFrame, spec: SeriesSpec = TICK_SERIES, count: Column | None = None) -> DataFrame:
    """One row per run of consecutive at-close prints: start_pos, end_pos, n_ticks, start_time.

    Where a row stands for several prints, ``count`` is the aggregate that gives their number.

    A hash aggregate with map-side partial results, so one long run costs no single task more than
    its own share of the prints.
    """
    # Positions follow time order, so the first print of a run has the run's smallest time; keeping
    # it as integer seconds keeps every aggregate buffer fixed-width (a hash aggregate, no sort).
    return (annotated.where("at_close")
            .groupBy(*spec.keys, "_island")
            .agg(F.min("pos").alias("start_pos"), F.max("pos").alias("end_pos"),
                 (F.count(F.lit(1)) if count is None else count).alias("n_ticks"), F.min(clock_seconds(F.col(spec.time))).alias("_start_secs"))
            .withColumn("start_time", clock_text(F.col("_start_secs")))
            .drop("_island", "_start_secs"))


def longest_close_run(runs: DataFrame, spec: SeriesSpec = TICK_SERIES) -> DataFrame:
    """Per series, the run with the most prints; the latest run (greatest start_pos) wins a tie."""
    best = F.max(F.struct("n_ticks", "start_pos", "start_time")).alias("_best")
    return (runs.groupBy(*spec.keys).agg(best)
            .select(*spec.keys, "_best.start_pos", "_best.n_ticks", "_best.start_time"))


def clock_seconds(text: Column) -> Column:
    """Seconds since midnight of ``HH:mm:ss`` text."""
    parts = F.split(text, ":")
    return (parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
            + parts.getItem(2).cast("int"))


def clock_text(seconds: Column) -> Column:
    """``HH:mm:ss`` text of seconds since midnight."""
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)


def _clock_text(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def lock_time(longest: DataFrame, spec: SeriesSpec = TICK_SERIES, open_time: str = OPEN_TIME,
              cap_minutes: float = CAP_MINUTES) -> DataFrame:
    """When each series settled on its close, from its longest at-close run.

    A run starting at position 0 gives the open time and 0.0 minutes.  Otherwise the minutes from
    the open to the run's first print, unrounded and negative before the open; above the cap the
    result is the cap time and the cap.
    """
    open_secs = sum(int(x) * m for x, m in zip(open_time.split(":"), (3600, 60, 1)))
    cap_text = _clock_text(open_secs + int(round(cap_minutes * 60)))
    minutes = (clock_seconds(F.col("start_time")) - F.lit(open_secs)).cast("double") / F.lit(60.0)
    at_open = F.col("start_pos") == 0
    capped = minutes > F.lit(cap_minutes)
    return longest.select(
        *spec.keys,
        F.when(at_open, F.lit(open_time)).when(capped, F.lit(cap_text))
         .otherwise(F.col("start_time")).alias("lock_time"),
        F.when(at_open, F.lit(0.0)).when(capped, F.lit(cap_minutes))
         .otherwise(minutes).alias("lock_minutes"))


def lock_records(prints: DataFrame, spec: SeriesSpec = TICK_SERIES, tolerance: float = DEFAULT_TOLERANCE,
                 open_time: str = OPEN_TIME, cap_minutes: float = CAP_MINUTES,
                 hot: list[str] | None = None, copies: bool = False, n_tasks: int | None = None) -> DataFrame:
    """Lock records ``(keys..., lock_time, lock_minutes)``, one per series of ``prints``; see :func:`annotate`."""
    runs = close_runs(annotate(prints, spec, tolerance, hot, copies, n_tasks), spec)
    return lock_time(longest_close_run(runs, spec), spec, open_time, cap_minutes)


def series_ends(prints: DataFrame, spec: SeriesSpec = TICK_SERIES) -> DataFrame:
    """Per series, the prices of its first and last print: ``open_price`` and ``close_price``.

    Each task first reduces its own prints to one row per series, so few rows are shuffled and a hot series is
    spread over many tasks.  Prints without a time are left out.  At one time, a print without an arrival id
    counts only when no other has one, and its price is then null, because the order is unknown.
    """
    secs, last = clock_seconds(F.col(spec.time)), F.col(spec.order[-1])
    price = F.when(last.isNotNull(), F.col(spec.price))
    rising = F.when(secs.isNotNull(), F.struct(secs, last.isNull(), last))
    falling = F.when(secs.isNotNull(), F.struct(secs, last))
    return prints.groupBy(*spec.keys).agg(F.min_by(price, rising).alias("open_price"), F.max_by(price, falling).alias("close_price"))


def early_lock_report(locks: DataFrame, date: str = "date", code: str = "code",
                      cap_minutes: float = CAP_MINUTES) -> DataFrame:
    """Per date, the series that locked before the cap, sorted by code; a date with none keeps an empty list.

    Grouping comes first and the cap test sits inside the aggregate, so dates whose series all
    locked late still produce a row.
    """
    entry = F.when(F.col("lock_minutes") < F.lit(cap_minutes),
                   F.struct(F.col(code).alias("code"), "lock_time", "lock_minutes"))
    return locks.groupBy(date).agg(F.sort_array(F.collect_list(entry)).alias("locks"))


def series_arrays(prints: DataFrame, spec: SeriesSpec = TICK_SERIES,
                  fields: tuple = ("time", "seq", "dtype", "price", "volume", "amount")) -> DataFrame:
    """One row per series with its prints as an array in series order.

    The array of a series is one value, so its final assembly is one task per series by nature;
    partial lists are still built map-side before the shuffle.
    """
    item = F.struct(*[F.col(f) for f in fields])
    return (prints.groupBy(*spec.keys)
            .agg(F.count(F.lit(1)).alias("n_ticks"), F.sort_array(F.collect_list(item)).alias("ticks")))
