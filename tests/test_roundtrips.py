"""Round trips through storage and text, and a property test of lock times on generated series."""

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickwright.functions import json as js
from tickwright.operators import series
from tickwright.operators.prints import valid_prints
from tickwright.plans import files, reports
from tickwright.plans import ticks as tick_plans
from tickwright.sources.tables import TICKS_SCHEMA

from test_series import model_lock


def test_layout_by_instrument_round_trip(spark, sf001, tmp_dir):
    ticks = spark.read.schema(TICKS_SCHEMA).parquet(f"{sf001}/ticks.parquet")
    out = f"{tmp_dir}/by_code"
    reports.write_by_instrument(ticks, out)
    back = reports.read_by_instrument(spark, out)
    assert back.count() == ticks.count()
    assert back.exceptAll(ticks).count() == 0 and ticks.exceptAll(back).count() == 0
    folders = sorted(d for d in os.listdir(out) if d.startswith("code="))
    codes = sorted(r.code for r in ticks.select("code").distinct().collect())
    assert folders == [f"code={c}" for c in codes]
    for d in folders[:5]:
        parts = sorted(f for f in os.listdir(f"{out}/{d}") if f.endswith(".parquet"))
        assert parts
        rows = []
        for part in parts:
            rows += [(r.date, r.time, r.seq) for r in spark.read.parquet(f"{out}/{d}/{part}").collect()]
        assert rows == sorted(rows)


def test_json_export_reads_back(spark, sf001):
    inst = spark.read.parquet(f"{sf001}/instruments.parquet")
    fields = [F.col("code"), F.col("name"), F.col("board"), F.col("listed").cast("string").alias("listed")]
    exported = inst.select("list_pos", js.to_compact_json(fields, keep_nulls=True).alias("doc"))
    back = exported.select("list_pos", F.from_json("doc", "code STRING, name STRING, board STRING, listed DATE")
                           .alias("r")).select("list_pos", "r.*")
    assert back.exceptAll(inst).count() == 0 and inst.exceptAll(back).count() == 0


def test_flow_report_text_in_rank_order(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/tick_lines.parquet")
    ranked = files.flow_report_from_lines(lines, fail_on_bad=False)
    reports.write_ordered_text(ranked, f"{tmp_dir}/report")
    parts = sorted(f for f in os.listdir(f"{tmp_dir}/report") if f.startswith("part-"))
    text = [line for p in parts for line in open(f"{tmp_dir}/report/{p}").read().splitlines()]
    expected = [r.line for r in ranked.orderBy("rank").collect()]
    assert text == expected


TIMES = [f"{h:02d}:{m:02d}:00" for h in (9, 10, 11, 13) for m in (0, 25, 27, 30, 45)]
PRICES = [9.9, 9.999, 9.9995, 10.0, 10.0005, 10.001, 10.002]
series_strategy = st.lists(st.tuples(st.sampled_from(TIMES), st.sampled_from(PRICES), st.booleans()),
                           min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(series_strategy, min_size=1, max_size=40), st.sampled_from([series.HOT_SERIES_PRINTS, 0]))
def test_lock_time_property(spark, monkeypatch, generated, hot_threshold):
    monkeypatch.setattr(series, "HOT_SERIES_PRINTS", hot_threshold)
    monkeypatch.setattr(series, "BLOCK_BITS", 2)
    rows, expected, seq = [], {}, 0
    day = dt.date(2026, 3, 2)
    for i, ticks in enumerate(generated):
        code = f"{i:06d}"
        ordered = []
        for time, price, replay in ticks:
            rows.append((day, code, time, 1, price, 1, 100, seq, None))
            if replay:  # the same print delivered twice
                rows.append((day, code, time, 1, price, 1, 100, seq, None))
            ordered.append((time, seq, price))
            seq += 1
        ordered.sort()
        expected[code] = model_lock([t for t, _, _ in ordered], [p for _, _, p in ordered])
    df = spark.createDataFrame(rows, TICKS_SCHEMA)
    locks = series.lock_records(valid_prints(df, ["date", "code", "time", "seq", "price"]))
    got = {r.code: (r.lock_time, r.lock_minutes) for r in locks.collect()}
    assert got == expected


def test_report_writers_refuse_existing_output(spark, sf0001, tmp_dir):
    lines = reports.report_lines(tick_plans.daily_early_locks(spark, sf0001))
    out = f"{tmp_dir}/report"
    reports.write_single_text(lines, out, ["date"])
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    written = open(f"{out}/{parts[0]}").read().splitlines()
    assert written == [r.line for r in lines.orderBy("date").collect()]
    with pytest.raises(Exception, match="already exists"):
        reports.write_single_text(lines, out, ["date"])
