"""Approximate jobs within their error bounds, and the raw-file report against a plain-Python model."""

import math
import re

import pandas as pd
import pytest

from tickwright.operators import series
from tickwright.plans import files, messages
from tickwright.plans import ticks as tick_plans
from tickwright.session import apply_job_settings

from test_series import model_lock


def test_quantiles_are_data_values_near_exact_rank(spark, sf001):
    locks = tick_plans.lock_records(spark, sf001).toPandas()
    got = {r.date: r for r in tick_plans.approx_lock_minutes_quantiles(spark, sf001).collect()}
    for d, g in locks.groupby("date"):
        values = sorted(g.lock_minutes)
        n = len(values)
        r = got[d]
        assert r.n_series == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (d, q, v)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (d, q)


def test_active_instruments_within_five_percent(spark, sf001):
    got = {r.interval_start: r for r in tick_plans.approx_active_instruments(spark, sf001).collect()}
    p = tick_plans.prints(spark, sf001, ["date", "code", "time", "seq"]).toPandas()
    secs = p.time.map(lambda t: int(t[:2]) * 3600 + int(t[3:5]) * 60 + int(t[6:8]))
    p["start"] = pd.to_datetime(p.date) + pd.to_timedelta(secs - secs % 300, unit="s")
    for start, g in p.groupby("start"):
        r = got[start.to_pydatetime()]
        assert r.n_prints == len(g)
        exact = g.code.nunique()
        assert abs(r.n_codes - exact) <= 0.05 * exact


def test_region_vehicles_within_five_percent(spark, sf001):
    apply_job_settings(spark)
    exact = {r.area: r for r in messages.region_flow_totals(spark, sf001).collect()}
    approx = {r.area: r for r in messages.approx_region_vehicles(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for area, r in approx.items():
        assert r.n_msgs == exact[area].n_msgs
        assert abs(r.n_vehicles - exact[area].n_vehicles) <= 0.05 * exact[area].n_vehicles


GOOD = re.compile(r"^(\d{4}-\d{2}-\d{2}),([^,]*),(([01]\d|2[0-3]):[0-5]\d:[0-5]\d),([+-]?\d+),"
                  r"([+-]?\d+(\.\d+)?),([+-]?\d+),([+-]?\d+)$", re.ASCII)


@pytest.mark.parametrize("hot_threshold", [series.HOT_SERIES_PRINTS, 0])
def test_report_from_lines_matches_model(spark, sf001, monkeypatch, hot_threshold):
    monkeypatch.setattr(series, "HOT_SERIES_PRINTS", hot_threshold)
    monkeypatch.setattr(series, "BLOCK_BITS", 2)
    lines = spark.read.parquet(f"{sf001}/tick_lines.parquet").toPandas()
    rows = []
    for r in lines.itertuples():
        body = r.line[:-1] if r.line.endswith("\r") else r.line
        m = GOOD.match(body)
        if not m:
            continue
        try:
            pd.Timestamp(m.group(1))
        except ValueError:
            continue
        price = float(m.group(6))
        if abs(int(m.group(5))) < 2**31 and abs(int(m.group(8))) < 2**31 and abs(int(m.group(9))) < 2**63 \
                and math.isfinite(price):
            rows.append((m.group(1), m.group(2), m.group(3), r.file_name, r.line_no, price))
    good = pd.DataFrame(rows, columns=["date", "code", "time", "file_name", "line_no", "price"])
    expected = {}
    for (d, c), g in good.sort_values(["time", "file_name", "line_no"]).groupby(["date", "code"], sort=False):
        expected.setdefault(d, []).append((c, *model_lock(list(g.time), list(g.price))))
    want = {}
    for d, entries in expected.items():
        kept = sorted(e for e in entries if e[2] < 120)
        want[d] = f"({d},List(" + ", ".join(f"({c},{t},{repr(float(m))})" for c, t, m in kept) + "))"
    got = {r.date.isoformat(): r.line for r in files.daily_lock_report(spark, sf001).collect()}
    assert got == want
