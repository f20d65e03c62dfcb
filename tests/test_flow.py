"""Money flow: side sums past 32 bits, rankings, per-date top-k, intervals."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tickwright.operators import flow
from tickwright.operators.ranking import with_row_number
from tickwright.plans import reports
from tickwright.plans import ticks as tick_plans

DAY = dt.date(2024, 3, 4)
SCHEMA = "date DATE, code STRING, time STRING, dtype INT, price DOUBLE, amount BIGINT, seq BIGINT"


def flow_rows():
    """Made-up prints for the test; the first instrument's sums pass 32 bits."""
    return [
        (DAY, "000021", "09:30:00", 2, 10.0, 2_000_000_000, 1),
        (DAY, "000021", "09:31:00", 2, 10.0, 2_000_000_000, 2),
        (DAY, "000022", "09:30:00", 2, 10.0, 5000, 3),
        (DAY, "000022", "09:31:00", 1, 10.0, 2000, 4),
        (DAY, "000022", "09:32:00", 0, 10.0, 900, 5),
        (DAY, "000022", "09:33:00", 1, 10.0, None, 6),
        (DAY, "000023", "09:30:00", 0, 10.0, 100, 7),
        (DAY, "000024", "09:30:00", 1, 10.0, 700, 8),
    ]


def test_net_flow_cases(spark):
    got = flow.net_flow(spark.createDataFrame(flow_rows(), SCHEMA))
    ranked = with_row_number(got, [F.col("net").desc(), F.col("date"), F.col("code")], "rank").collect()
    assert [(r.code, r.inflow, r.outflow, r.net, r.rank) for r in ranked] == [
        ("000021", 4_000_000_000, 0, 4_000_000_000, 1),
        ("000022", 5000, 2000, 3000, 2),
        ("000023", 0, 0, 0, 3),
        ("000024", 0, 700, -700, 4),
    ]
    line = reports.flow_lines(got).where(F.col("code") == "000021").first().line
    assert line == "((2024-03-04,000021),(4000000000,0,4000000000))"


def test_interval_net_flow(spark):
    rows = [(DAY, "A", "09:34:59", 2, 1.0, 10, 1), (DAY, "A", "09:35:00", 2, 1.0, 5, 2),
            (DAY, "A", "09:30:00", 1, 1.0, 3, 3), (DAY, "B", "23:59:59", 0, 1.0, 3, 4)]
    got = {(r.code, r.interval_start): (r.interval_end, r.net)
           for r in flow.interval_net_flow(spark.createDataFrame(rows, SCHEMA)).collect()}
    t = dt.datetime(2024, 3, 4, 9, 30)
    assert got[("A", t)] == (t + dt.timedelta(minutes=5), 7)
    assert got[("A", t + dt.timedelta(minutes=5))] == (t + dt.timedelta(minutes=10), 5)
    assert got[("B", dt.datetime(2024, 3, 4, 23, 55))] == (dt.datetime(2024, 3, 5), 0)


def test_top_per_date_matches_pandas(spark, sf001):
    flows = tick_plans.net_flow(spark, sf001).toPandas()
    top = tick_plans.net_flow_top_per_date(spark, sf001, k=3).toPandas()
    expected = (flows.sort_values(["date", "net", "code"], ascending=[True, False, True])
                .groupby("date").head(3))
    assert len(top) == len(expected)
    merged = top.merge(expected, on=["date", "code"])
    assert len(merged) == len(expected)


def test_ranking_is_total_order(spark, sf001):
    ranked = tick_plans.net_flow_ranking(spark, sf001).toPandas()
    assert list(ranked["rank"]) == list(range(1, len(ranked) + 1))
    expected = ranked.sort_values(["net", "date", "code"], ascending=[False, True, True])
    assert list(expected["rank"]) == list(range(1, len(ranked) + 1))


def test_row_number_many_partitions(spark):
    pdf = pd.DataFrame({"k": [i % 97 for i in range(5000)], "v": range(5000)})
    df = spark.createDataFrame(pdf).repartition(17)
    got = with_row_number(df, [F.col("k"), F.col("v")], "n", start=0).toPandas()
    expected = pdf.sort_values(["k", "v"]).reset_index(drop=True)
    assert list(got["n"]) == list(range(5000))
    assert list(got["v"]) == list(expected["v"])


def test_late_report(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/ticks.parquet").toPandas().drop_duplicates("seq")
    ev = pd.to_datetime(ticks.date.astype(str) + " " + ticks.time)
    delay = (ticks.recv_ts - ev).dt.total_seconds()
    got = {r.date: r for r in tick_plans.late_tick_report(spark, sf001).collect()}
    for d, g in ticks.assign(delay=delay).groupby("date"):
        r = got[d]
        assert r.n_prints == len(g)
        assert r.n_late == int((g.delay > 60).sum())
        assert r.n_unknown == int(g.recv_ts.isna().sum())
        assert abs(r.max_delay_s - g.delay.max()) < 1e-6
