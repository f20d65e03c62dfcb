"""Lock times and series operators: hand-derived cases, odd rows, a plain-Python model, tiny buckets."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickwright.operators import series
from tickwright.operators.prints import valid_prints
from tickwright.plans import reports
from tickwright.plans import ticks as tick_plans

DAY = dt.date(2024, 3, 4)

# Made-up series for the test: (code, [(time, price), ...] in seq order, lock_time, lock_minutes, in report)
CASES = [
    ("000001", [("09:25:00", 10), ("10:00:00", 10), ("14:00:00", 10)], "09:30:00", 0.0, True),
    ("000002", [("09:30:00", 9.9), ("09:45:30", 10), ("10:00:00", 10)], "09:45:30", 15.5, True),
    ("000003", [("09:30:00", 9.9), ("09:40:00", 10), ("09:41:00", 10), ("09:42:00", 10), ("10:00:00", 9.9),
                ("10:30:00", 10), ("14:59:00", 10)], "09:40:00", 10.0, True),
    ("000004", [("09:31:00", 10), ("09:32:00", 10), ("10:00:00", 9.9), ("10:30:00", 10), ("10:31:00", 10)],
     "10:30:00", 60.0, True),
    ("000005", [("09:30:00", 9.9), ("13:05:00", 10)], "11:30:00", 120.0, False),
    ("000006", [("09:30:00", 9.9), ("11:30:00", 10)], "11:30:00", 120.0, False),
    ("000007", [("14:00:00", 10)], "09:30:00", 0.0, True),
    ("000008", [("09:25:00", 9.9), ("09:27:00", 10)], "09:27:00", -3.0, True),
    ("000009", [("09:30:00", 10.002), ("09:36:00", 10.0005), ("09:50:00", 10)], "09:36:00", 6.0, True),
    ("000010", [("09:30:00", 10), ("09:40:00", 9.9), ("09:50:00", 10)], "09:50:00", 20.0, True),
    ("000011", [("09:30:00", 9.9), ("09:31:00", 9.9), ("10:00:00", 10), ("10:00:00", 9.9)], "09:30:00", 0.0, True),
]

SCHEMA = "date DATE, code STRING, time STRING, dtype INT, price DOUBLE, volume INT, amount BIGINT, seq BIGINT"


def case_rows():
    rows, seq = [], 0
    for code, ticks, *_ in CASES:
        for time, price in ticks:
            rows.append((DAY, code, time, 1, float(price), 1, 100, seq))
            seq += 1
    # 000005 alone on the next day: that date must keep an empty report list
    for time, price in CASES[4][1]:
        rows.append((DAY + dt.timedelta(days=1), "000005", time, 1, float(price), 1, 100, seq))
        seq += 1
    return rows


def odd_rows(start):
    """Invented odd prints: a replayed copy, bad prices; none may change any lock time."""
    return [
        (DAY, "000002", "09:45:30", 1, 10.0, 1, 100, 2),       # copy of seq 2 (identical row)
        (DAY, "000002", "09:50:00", 1, float("nan"), 1, 100, start),
        (DAY, "000002", "09:51:00", 1, None, 1, 100, start + 1),
        (DAY, "000002", "15:10:00", 1, float("inf"), None, None, start + 2),
    ]


@pytest.fixture(scope="module")
def hand_ticks(spark):
    rows = case_rows()
    return spark.createDataFrame(rows + odd_rows(len(rows) + 10), SCHEMA)


@pytest.mark.parametrize("hot_threshold", [series.HOT_SERIES_PRINTS, 0])
def test_hand_cases(hand_ticks, monkeypatch, hot_threshold):
    monkeypatch.setattr(series, "HOT_SERIES_PRINTS", hot_threshold)
    monkeypatch.setattr(series, "BLOCK_BITS", 1)
    locks = series.lock_records(valid_prints(hand_ticks, ["date", "code", "time", "seq", "price"]))
    got = {(r.code, r.date): (r.lock_time, r.lock_minutes) for r in locks.collect()}
    for code, _, lock_time, minutes, _ in CASES:
        assert got[(code, DAY)] == (lock_time, minutes), code
    assert got[("000005", DAY + dt.timedelta(days=1))] == ("11:30:00", 120.0)
    assert len(got) == len(CASES) + 1


def test_report_and_text(hand_ticks):
    locks = series.lock_records(valid_prints(hand_ticks, ["date", "code", "time", "seq", "price"]))
    report = {r.date: r.locks for r in series.early_lock_report(locks).collect()}
    assert [e.code for e in report[DAY]] == [c for c, *_, inside in CASES if inside]
    assert report[DAY + dt.timedelta(days=1)] == []
    lines = {r.date: r.line for r in reports.report_lines(series.early_lock_report(locks)).collect()}
    assert lines[DAY + dt.timedelta(days=1)] == "(2024-03-05,List())"
    assert lines[DAY].startswith("(2024-03-04,List((000001,09:30:00,0.0), (000002,09:45:30,15.5), ")
    assert "(000008,09:27:00,-3.0)" in lines[DAY]


@pytest.mark.parametrize("hot_threshold", [series.HOT_SERIES_PRINTS, 0])
def test_runs_and_positions(hand_ticks, monkeypatch, hot_threshold):
    monkeypatch.setattr(series, "HOT_SERIES_PRINTS", hot_threshold)
    prints = valid_prints(hand_ticks, ["date", "code", "time", "seq", "price"])
    ann = series.annotate(prints).where(F.col("code") == "000003").orderBy("pos").collect()
    assert [r.pos for r in ann] == list(range(7))
    assert all(r.close_price == 10.0 for r in ann)
    runs = series.close_runs(series.annotate(prints)).where(F.col("code") == "000003").orderBy("start_pos").collect()
    assert [(r.start_pos, r.end_pos, r.n_ticks, r.start_time) for r in runs] == [
        (1, 3, 3, "09:40:00"), (5, 6, 2, "10:30:00")]


def model_lock(times, prices, open_secs=34200, cap=120.0):
    """Plain-Python lock time of one series already in series order."""
    close = prices[-1]
    marked = [abs(p - close) < 0.001 for p in prices]
    best, i = None, 0
    while i < len(prices):
        if marked[i]:
            j = i
            while j + 1 < len(prices) and marked[j + 1]:
                j += 1
            cand = (j - i + 1, i)
            best = cand if best is None or cand >= best else best
            i = j + 1
        else:
            i += 1
    start = best[1]
    if start == 0:
        return "09:30:00", 0.0
    h, m, s = map(int, times[start].split(":"))
    minutes = (h * 3600 + m * 60 + s - open_secs) / 60.0
    return ("11:30:00", cap) if minutes > cap else (times[start], minutes)


def model_locks(pdf: pd.DataFrame) -> dict:
    pdf = pdf.drop_duplicates("seq")
    pdf = pdf[pdf.price.map(lambda p: p is not None and math.isfinite(p))]
    out = {}
    for (d, c), g in pdf.sort_values(["time", "seq"]).groupby(["date", "code"], sort=False):
        out[(d, c)] = model_lock(list(g.time), list(g.price))
    return out


@pytest.mark.parametrize("hot_threshold, block_bits, max_routed", [
    (series.HOT_SERIES_PRINTS, series.BLOCK_BITS, series.MAX_ROUTED_SERIES), (0, 1, series.MAX_ROUTED_SERIES),
    (100, 3, series.MAX_ROUTED_SERIES), (100, 3, 2)])
def test_matches_model_on_table(spark, sf001, monkeypatch, hot_threshold, block_bits, max_routed):
    # threshold 0 sends every series through the bucket plan by name, and one-bit blocks put nearly
    # every print in its own bucket, exercising every cross-bucket prefix; 100 mixes both plans, and
    # a routing cap of 2 sends every series to the bucket plan without naming them
    monkeypatch.setattr(series, "HOT_SERIES_PRINTS", hot_threshold)
    monkeypatch.setattr(series, "BLOCK_BITS", block_bits)
    monkeypatch.setattr(series, "MAX_ROUTED_SERIES", max_routed)
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet")
    got = {(r.date, r.code): (r.lock_time, r.lock_minutes) for r in tick_plans.lock_records(spark, sf001).collect()}
    expected = model_locks(ticks.select("date", "code", "time", "seq", "price").toPandas())
    assert got == expected


def test_independent_of_partitioning(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet").select("date", "code", "time", "seq", "price")
    a = series.lock_records(valid_prints(ticks, ["date", "code", "time", "seq", "price"]))
    b = series.lock_records(valid_prints(ticks.repartition(13, "price"), ["date", "code", "time", "seq", "price"]))
    assert sorted(a.collect()) == sorted(b.collect())


def test_price_change_and_series_arrays(spark, hand_ticks):
    prints = valid_prints(hand_ticks, ["date", "code", "time", "seq", "price", "dtype", "volume", "amount"])
    changes = (series.annotate(prints).where((F.col("code") == "000004") & (F.col("pos") > 0))
               .orderBy("pos").select(F.abs(F.col("price") - F.col("prev_price")).alias("c")).collect())
    assert [round(r.c, 6) for r in changes] == [0.0, 0.1, 0.1, 0.0]
    arrays = {r.code: r for r in series.series_arrays(prints).where(F.col("date") == DAY).collect()}
    assert arrays["000011"].n_ticks == 4
    assert [t.seq for t in arrays["000011"].ticks] == sorted(t.seq for t in arrays["000011"].ticks)


@pytest.mark.parametrize("hot", [[], ["2024-03-04\u0001000003", "2024-03-04\u0001000011"]])
def test_copies_are_dropped_inside_the_series(spark, hot):
    """Prints that arrive again, next to others of the same time, leave every series column as it was."""
    prints = spark.createDataFrame(case_rows(), SCHEMA).select("date", "code", "time", "seq", "price")
    expected = series.annotate(prints, hot=[])
    again = prints.union(prints).union(prints.where("seq % 2 = 0"))
    got = series.annotate(again, hot=hot, copies=True)
    assert sorted(map(str, got.select(expected.columns).collect())) == sorted(map(str, expected.collect()))


def test_lock_records_shuffle_ordinary_prints_once(spark, sf0001):
    plan = tick_plans.lock_records(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_series_ends_take_one_shuffle(spark):
    """First and last price of series made up for the test, some with prints that lack a time or an arrival id."""
    rows = [("A", "09:31:00", 5, 3.0), ("A", "09:30:00", 9, 2.0), ("A", "09:30:00", 4, 1.0), ("A", "09:31:00", 7, 4.0),
            ("A", None, 1, 8.0), ("A", None, 99, 9.0), ("A", "09:30:00", None, 8.0), ("A", "09:31:00", None, 9.0),
            ("B", "09:30:00", None, 1.0), ("B", "09:31:00", 2, 2.0), ("C", None, 1, 1.0), (None, "10:00:00", 3, 6.0)]
    prints = spark.createDataFrame([(DAY, *r) for r in rows + rows[:4]], "date DATE, code STRING, time STRING, seq BIGINT, price DOUBLE")
    ends = series.series_ends(prints)
    assert ends._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.code: (r.open_price, r.close_price) for r in ends.collect()} == {
        "A": (1.0, 4.0), "B": (None, 2.0), "C": (None, None), None: (6.0, 6.0)}
