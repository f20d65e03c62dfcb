"""Removing copies of prints: right rows, and tasks that stay small as the table grows."""

import datetime as dt

import pytest

from tickwright.operators import prints, series
from tickwright.plans import ticks as tick_plans
from tickwright.sources.tables import TICKS_SCHEMA


@pytest.fixture()
def base(spark, tmp_dir):
    """2,000 prints made up for the test, every tenth stored twice and every hundredth without a price."""
    day = dt.date(2026, 3, 2)
    rows = [(day, f"{k % 7:06d}", f"10:{k % 60:02d}:00", 1, None if k % 100 == 0 else 1.5, 1, 150, k, None) for k in range(2000)]
    spark.createDataFrame(rows + rows[::10], TICKS_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/ticks.parquet")
    return tmp_dir


def rows_by_task(rows):
    return [len(part) for part in rows.rdd.glom().collect()]


def test_tasks_that_remove_copies_keep_their_size(spark, base, monkeypatch):
    assert len(rows_by_task(tick_plans.tick_dedup(spark, base))) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(prints, "ROWS_PER_TASK", 100)
    sizes = rows_by_task(tick_plans.tick_dedup(spark, base))
    assert len(sizes) == 23 and sum(sizes) == 2000 and max(sizes) < 200
    assert {r.seq for r in tick_plans.tick_dedup(spark, base).collect()} == set(range(2000))


def test_valid_prints_keep_their_task_size(spark, base, monkeypatch):
    monkeypatch.setattr(prints, "ROWS_PER_TASK", 100)
    sizes = rows_by_task(tick_plans.prints(spark, base, ["date", "code", "time", "seq"]))
    assert len(sizes) == 23 and sum(sizes) == 1980 and max(sizes) < 200
    assert sum(r.n_prints for r in tick_plans.approx_active_instruments(spark, base).collect()) == 1980


@pytest.mark.parametrize("rows_per_task, most_named, shuffles", [
    (prints.GROUPED_ROWS_PER_TASK, series.MAX_ROUTED_SERIES, 1), (314, series.MAX_ROUTED_SERIES, 3), (100, 2, 2)])
def test_ordinary_series_are_gathered_in_one_shuffle(spark, base, monkeypatch, rows_per_task, most_named, shuffles):
    monkeypatch.setattr(prints, "GROUPED_ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(series, "MAX_ROUTED_SERIES", most_named)
    gathered = tick_plans.tick_series(spark, base)
    assert gathered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == shuffles
    expected = {f"{c:06d}": sorted((f"10:{k % 60:02d}:00", k) for k in range(2000) if k % 7 == c and k % 100) for c in range(7)}
    assert {r.code: [(t.time, t.seq) for t in r.ticks] for r in gathered.collect()} == expected


def test_dealing_by_series_keeps_odd_rows(spark):
    """Prints made up for the test: null codes, dates, times and ids, copies, and one id with two prices."""
    day = dt.date(2026, 3, 2)
    odd = [(day, "A", "10:00:00", 1, 1.0), (day, "A", "10:00:00", 1, 2.0), (day, None, "10:00:00", 2, 1.0), (None, "A", None, 3, 1.0),
           (None, None, None, None, 1.0), (day, "", "", None, -0.0), (day, "A", "10:00:00", 4, None), (day, "A", "10:00:00", 5, float("nan"))]
    ticks = spark.createDataFrame(odd + odd[:6], "date DATE, code STRING, time STRING, seq BIGINT, price DOUBLE")
    by_id, by_series = (prints.valid_prints(ticks, ticks.columns, by=by).collect() for by in (None, ("date", "code")))
    assert len(by_id) == 6 and sorted(map(str, by_id)) == sorted(map(str, by_series))
