"""Runs of equal price: the same lock records as from prints, however the prints are cut into batches."""

import random

import pytest

from tickwright.operators import price_runs, series


def frame(spark, rows):
    """Made-up prints ``(code, time, seq, price)`` of one day."""
    rows = [(c, c, t, s, p) for c, t, s, p in rows]
    prints = spark.createDataFrame(rows, "series STRING, code STRING, time STRING, seq BIGINT, price DOUBLE")
    return prints.selectExpr("series", "DATE'2026-03-02' AS date", "code", "time", "seq", "price")


def random_prints(seed, codes=12, n=60):
    rng = random.Random(seed)
    times = [f"{h:02d}:{m:02d}:{s:02d}" for h in (9, 10, 13) for m in (29, 30, 39, 40, 59) for s in (0, 1)]
    # prices a step of 0.001 apart can count as equal to the close
    return [(f"{c:06d}", rng.choice(times), c * n + k, rng.choice([1.0, 1.001, 1.002, 2.5])) for c in range(codes) for k in range(n)]


@pytest.mark.parametrize("hot", [1 << 20, 3])
def test_lock_records_of_runs_equal_those_of_prints(spark, monkeypatch, hot):
    monkeypatch.setattr(series, "HOT_SERIES_PRINTS", hot)
    prints = frame(spark, random_prints(1))
    runs = price_runs.combined(price_runs.single(prints))
    assert runs.count() < prints.count()
    expected = series.lock_records(prints.drop("series"))
    assert sorted(price_runs.lock_records(runs).collect()) == sorted(expected.collect())


def test_only_prints_inside_a_run_overlap(spark):
    stored = price_runs.combined(price_runs.single(frame(spark, [
        (code, time, seq, price) for code in "abcde" for time, seq, price in [("09:31:00", 10, 1.0), ("09:33:00", 11, 1.0), ("09:35:00", 12, 2.0)]])))
    new = frame(spark, [("a", "09:36:00", 20, 2.0), ("b", "09:34:00", 21, 3.0), ("c", "09:32:00", 22, 3.0), ("d", "09:33:00", 11, 1.0)])
    found = price_runs.overlapping(stored.unionByName(price_runs.single(new)))
    assert sorted(r.series for r in found.collect()) == ["c", "d"]
