"""The area store keeps the newest values and counts each message once."""

import json

from tickwright.plans import areas


def region(**flows):
    return json.dumps({"areas": {area: {"flow": flow, "cumFlow": cum} for area, (flow, cum) in flows.items()}})


def test_area_store_in_any_order_and_rerun(spark, tmp_dir):
    # made-up messages: the newest lacks a flow, one has no time, one is delivered twice
    rows = [(1, 100, region(a=(1, 10), b=(5, None))), (2, 300, region(a=(None, 30))), (3, 200, region(a=(2, 20))),
            (4, None, region(a=(9, 90), c=(7, 70))), (3, 200, region(a=(2, 20))), (5, 200, region(a=(4, 25)))]
    msgs = spark.createDataFrame([(i, t, "region", p) for i, t, p in rows], "msg_id BIGINT, tstamp BIGINT, kind STRING, payload STRING")
    expected = {("a", 4, 30, 5), ("b", 5, None, 1), ("c", None, None, 1)}
    late_first = [msgs.where("msg_id = 2"), msgs, msgs]
    for part in late_first:
        areas.update_area_store(spark, tmp_dir, part)
    assert {tuple(r) for r in areas.read_area_store(spark, tmp_dir).collect()} == expected


def test_the_greater_message_id_wins_at_equal_times_in_any_split(spark, tmp_dir):
    # made-up messages of one time; the one with the greater id has the value that sorts first as text
    rows = [(5, 100, region(a=(10, 10))), (3, 100, region(a=(90, 90)))]
    schema = "msg_id BIGINT, tstamp BIGINT, kind STRING, payload STRING"
    one, other = (spark.createDataFrame([(i, t, "region", p)], schema) for i, t, p in rows)
    for name, runs in (("both", [one.union(other)]), ("up", [other, one]), ("down", [one, other, one])):
        for msgs in runs:
            areas.update_area_store(spark, f"{tmp_dir}/{name}", msgs)
        assert [tuple(r) for r in areas.read_area_store(spark, f"{tmp_dir}/{name}").collect()] == [("a", 10, 10, 2)]
