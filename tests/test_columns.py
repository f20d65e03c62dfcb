"""Column jobs: numeric recovery, timestamps, calendar, intervals, labels, decimals, number text."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickwright.functions import columns as cols
from tickwright.functions.text import double_text, utf8_text
from tickwright.session import apply_job_settings


def test_recover_numeric(spark):
    # made-up flow texts and tag lists for the test, including unparseable ones
    rows = [("x", ["a"]), ("9", []), ("-7", ["a", "b"]), ("0", ["a"]), (None, ["a"]), (" 5", ["a"]),
            ("٣٤", ["a", None]), ("+12", None), ("2147483648", ["a"]), ("１２", ["a"])]
    df = spark.createDataFrame(rows, "flow_text STRING, tags ARRAY<STRING>")
    got = [(r.flow, r.per_tag, r.sign, r.error) for r in cols.recover_numeric(df).collect()]
    assert got == [(None, None, None, "parse"), (9, None, 1, "divide"), (-7, -3, -1, None), (0, 0, 1, None),
                   (None, None, None, "parse"), (None, None, None, "parse"), (34, 17, 1, None),
                   (12, None, 1, "divide"), (None, None, None, "parse"), (12, 12, 1, None)]


def test_timestamps(spark):
    apply_job_settings(spark)
    # made-up send times for the test, including impossible dates and junk
    rows = [(1, 1495782331000, "2017-05-26 07:05:31"), (2, None, "2017-05-26T15:05:31+08:00"),
            (3, None, "2017-05-26T07:05:31.250Z"), (4, None, "1495782331000"), (5, None, "2017-02-30 07:05:31"),
            (6, None, ""), (7, None, None), (8, None, "junk"), (9, None, "99999999999999999999")]
    df = cols.normalize_timestamps(spark.createDataFrame(rows, "msg_id BIGINT, tstamp BIGINT, sent_text STRING"))
    got = {r.msg_id: (r.sent_ms, r.sent_fmt) for r in df.collect()}
    assert got[1] == got[2] == got[4] == (1495782331000, "2017-05-26 07:05:31")
    assert got[3] == (1495782331250, "2017-05-26 07:05:31")
    assert all(got[i] == (None, None) for i in (5, 6, 7, 8, 9))
    first = df.where("msg_id = 1").first()
    assert first.tstamp_ts.replace(tzinfo=None) == dt.datetime(2017, 5, 26, 7, 5, 31)


def test_calendar_and_intervals(spark):
    df = spark.createDataFrame([(dt.date(2015, 12, 12), 1495782331000), (dt.date(2015, 12, 14), 1495782600000)],
                               "d DATE, ms BIGINT")
    got = df.select(cols.calendar_weekday(F.col("d")).alias("w"), cols.interval_wait(F.col("ms")).alias("wait")).collect()
    assert [(r.w, r.wait) for r in got] == [(6, 269000), (1, 300000)]


def test_labels_and_decimals(spark):
    df = spark.createDataFrame([(1, "a", Decimal("5.00"), "A")], "ID BIGINT, NAME STRING, LENGTH DECIMAL(12,2), name2 STRING")
    df = df.withColumnRenamed("name2", "name")
    low = cols.lowercase_labels(df)
    assert low.columns == ["id", "length", "name"]
    assert low.first().name == "A"
    dbl = cols.decimals_to_double(spark.createDataFrame([(1, Decimal("5.25")), (2, None)], "ID BIGINT, LENGTH DECIMAL(12,2)"))
    assert dict(dbl.dtypes)["LENGTH"] == "double"
    assert [r.LENGTH for r in dbl.orderBy("ID").collect()] == [5.25, None]


def test_double_text_and_utf8(spark):
    values = [0.0, 15.5, 2621 / 60, -3.0, 9.99, 1e7, 123456789.5, 1e-4, 0.00123, -2.5e-5, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    assert got[:5] == ["0.0", "15.5", "43.68333333333333", "-3.0", "9.99"]
    assert got[5:] == ["10000000.0", "123456789.5", "0.0001", "0.00123", "-0.000025", "10000000000000000000000.0"]
    assert all(float(t) == v for t, v in zip(got, values))
    b = spark.createDataFrame([(bytearray(b"ab\xff\xfec"),), (bytearray("é".encode()),)], "b BINARY")
    assert [r.t for r in b.select(utf8_text(F.col("b")).alias("t")).collect()] == ["ab��c", "é"]


def test_whole_text_counts(spark):
    df = spark.createDataFrame([("12\n", ["a"], 2**62), ("12", ["a"], 0)], "flow_text STRING, tags ARRAY<STRING>, tstamp BIGINT")
    assert [r.flow for r in cols.recover_numeric(df).collect()] == [None, 12]
    assert [r.tstamp_ts is None for r in cols.normalize_timestamps(df, "flow_text").collect()] == [True, False]
