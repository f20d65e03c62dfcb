"""JSON messages: strict object parsing, typed records, projections, deep search, flattening, export."""

import json

import pytest
from pyspark.sql import functions as F

from tickwright.functions import json as js
from tickwright.plans import messages as msg
from tickwright.plans import segments
from tickwright.session import apply_job_settings

MESSAGES = "msg_id BIGINT, kind STRING, payload STRING"


@pytest.fixture(scope="module")
def parsed(spark):
    apply_job_settings(spark)
    # made-up messages for the test, including deliberately malformed payloads
    rows = [
        (1, "vehicle", '{"numb": "V1", "color": "red", "ptype": null, "extra": 1}'),
        (2, "vehicle", '{"color": "red"}'),
        (3, "vehicle", '{"numb": 5}'),
        (4, "vehicle", '{"numb": "V4", "color": 7}'),
        (5, "vehicle", '{"numb": "V5"} trailing'),
        (6, "vehicle", '{"numb": "V6"}{"numb": "V7"}'),
        (7, "vehicle", None),
        (8, "vehicle", '[{"numb": "V8"}]'),
        (9, "vehicle", '{"Numb": "V9"}'),
        (10, "ping", "{}"),
        (11, "region", '{"areas": {"A1": {"flow": 90, "vehSet": [3, 1, 3]}, "A1": {"flow": 80, "cumFlow": 5}, '
                       '"a1": {"flow": 1, "vehSet": [2, null]}}}'),
        (12, "region", '{"areas": {}}'),
        (13, "region", '{"other": 1}'),
        (14, "envelope", '{"tstamp": 1495782331000, "data": [{"flow": 1, "tindex": 2.5, "ttime": 3}, {"flow": "x"}], '
                         '"msg": "ok", "89": 1}'),
        (15, "envelope", '{"tstamp": 1, "data": [], "msg": 5}'),
        (16, "project", '{"name": "P", "teams": [{"role": "ops", "members": [{"name": "A", "experience": 1.5}, '
                        '{"name": "B"}]}, {"role": "data", "members": []}]}'),
        (17, "person", '{"p": {"name": "A", "kids": [{"name": "B"}, {"x": {"name": "C"}}]}}'),
        (18, "vehicle", "{'numb': 'V18'}"),
    ]
    return msg.message_status(msg.with_doc(spark.createDataFrame(rows, MESSAGES)))


def status(parsed):
    return {r.msg_id: r.status for r in parsed.collect()}


def test_status(parsed):
    got = status(parsed)
    assert got[1] == "ok" and got[10] == "ok"
    assert [got[i] for i in (2, 3, 4, 9)] == ["missing_required"] * 4
    assert [got[i] for i in (5, 6, 7, 8, 18)] == ["malformed"] * 5


def test_vehicles(parsed):
    rows = msg.vehicles(parsed.where("status = 'ok' and kind = 'vehicle'")).collect()
    assert [(r.msg_id, r.numb, r.color, r.ptype) for r in rows] == [(1, "V1", "red", None)]


def test_regions(parsed):
    entries = {(r.msg_id, r.area): (r.flow, r.cum_flow, r.veh_set)
               for r in msg.region_entries(parsed.where("kind = 'region'")).collect()}
    assert entries == {(11, "A1"): (80, 5, []), (11, "a1"): (1, None, [2])}
    flows = {r.msg_id: r.flows for r in msg.area_flows(parsed.where("kind = 'region'")).collect()}
    assert flows == {11: {"A1": 80, "a1": 1}, 12: {}, 13: None}


def test_envelopes(parsed):
    env = parsed.where("kind = 'envelope'")
    heads = {r.msg_id: (r.msg, r.first_flow, r.n_data) for r in msg.envelope_headers(env).collect()}
    assert heads == {14: ("ok", 1, 2), 15: (None, None, 0)}
    entries = [(r.msg_id, r.idx, r.tstamp, r.flow, r.tindex, r.ttime) for r in msg.envelope_entries(env).collect()]
    assert sorted(entries) == [(14, 0, 1495782331000, 1, 2.5, 3.0), (14, 1, 1495782331000, None, None, None)]


def test_project_members(parsed):
    rows = msg.project_members(parsed.where("kind = 'project'")).orderBy("team_idx", "member_idx").collect()
    assert [(r.project, r.team_idx, r.role, r.member_idx, r.member_name, r.experience) for r in rows] == [
        ("P", 0, "ops", 0, "A", 1.5), ("P", 0, "ops", 1, "B", None)]


def test_deep_search(spark, parsed):
    docs = parsed.where("kind in ('person', 'project') and doc is not null")
    rows = js.find_members(spark, docs, "name", "msg_id", "doc").collect()
    person = sorted((r.path, r.depth, r.value, r.is_first) for r in rows if r.msg_id == 17)
    assert person == [("$.p.kids[0].name", 4, "B", False), ("$.p.kids[1].x.name", 5, "C", False),
                      ("$.p.name", 2, "A", True)]
    project = sorted((r.path, r.is_first) for r in rows if r.msg_id == 16)
    assert project == [("$.name", True), ("$.teams[0].members[0].name", False), ("$.teams[0].members[1].name", False)]


def test_deep_search_against_python(spark, sf001):
    apply_job_settings(spark)
    got = {(r.msg_id, r.path): (r.depth, r.value) for r in msg.json_deep_search(spark, sf001).collect()}
    pdf = spark.read.parquet(f"{sf001}/messages.parquet").toPandas().drop_duplicates("msg_id")
    expected = {}

    def walk(mid, v, path, depth):
        if isinstance(v, dict):
            for k, x in v.items():
                p = f"{path}.{k}"
                if k == "name":
                    expected[(mid, p)] = (depth + 1, x if isinstance(x, str) or x is None
                                          else json.dumps(x, separators=(",", ":")))
                walk(mid, x, p, depth + 1)
        elif isinstance(v, list):
            for i, x in enumerate(v):
                walk(mid, x, f"{path}[{i}]", depth + 1)

    for r in pdf[pdf.kind.isin(["person", "project"])].itertuples():
        try:
            doc = json.loads(r.payload)
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            walk(r.msg_id, doc, "$", 0)
    assert got == expected


def test_export(spark):
    df = spark.createDataFrame([("000001", " Name é \"q\" ", None, None)], "code STRING, name STRING, board STRING, listed DATE")
    fields = [F.col("code"), F.col("name"), F.col("board"), F.col("listed").cast("string").alias("listed")]
    compact = df.select(js.to_compact_json(fields).alias("d")).first().d
    assert compact == '{"code":"000001","name":" Name é \\"q\\" "}'
    nulls = df.select(js.to_compact_json(fields, keep_nulls=True).alias("d")).first().d
    assert nulls == '{"code":"000001","name":" Name é \\"q\\" ","board":null,"listed":null}'
    assert json.loads(df.select(js.to_pretty_json(F.struct(*fields)).alias("d")).first().d)["code"] == "000001"


def test_exports_match_python(spark, sf001):
    inst = spark.read.parquet(f"{sf001}/instruments.parquet").collect()
    compact = {r.list_pos: r.doc for r in segments.json_export(spark, sf001).collect()}
    nulls = {r.list_pos: r.doc for r in segments.json_export_nulls(spark, sf001).collect()}
    for r in inst:
        record = {"code": r.code, "name": r.name, "board": r.board,
                  "listed": r.listed.isoformat() if r.listed else None}
        assert json.loads(compact[r.list_pos]) == {k: v for k, v in record.items() if v is not None}
        assert compact[r.list_pos] == json.dumps({k: v for k, v in record.items() if v is not None},
                                                 separators=(",", ":"), ensure_ascii=False)
        assert nulls[r.list_pos] == json.dumps(record, separators=(",", ":"), ensure_ascii=False)

    seg = sorted(spark.read.parquet(f"{sf001}/segments.parquet").collect(), key=lambda r: r.ID)
    batches = {r.batch_no: r for r in segments.json_batches(spark, sf001).collect()}
    for b in range(0, len(seg), 1000):
        chunk = seg[b:b + 1000]
        parts = []
        for r in chunk:
            fields = [f'"id":{r.ID}']
            if r.LENGTH is not None:
                fields.append(f'"length":{r.LENGTH:.2f}')
            if r.NAME is not None:
                fields.append('"name":' + json.dumps(r.NAME, ensure_ascii=False))
            parts.append("{" + ",".join(fields) + "}")
        assert batches[b // 1000].n_rows == len(chunk)
        assert batches[b // 1000].doc == "[" + ",".join(parts) + "]"


def test_envelope_batches(spark, sf0001):
    batches = segments.json_batches(spark, sf0001)
    wrapped = segments.envelope_batches(batches, 1495782331000, 'made-up "note"')
    for plain, env in zip(sorted(batches.collect()), sorted(wrapped.collect())):
        doc = json.loads(env.doc)
        assert list(doc) == ["tstamp", "data", "msg"]
        assert doc["tstamp"] == 1495782331000 and doc["msg"] == 'made-up "note"'
        assert doc["data"] == json.loads(plain.doc)


def test_sparse_export_leaves_out_absent_entries(spark):
    rows = [(1, ["45", None, None, "90"], "a \"b\"\n", None), (1, ["45", None, None, "90"], "a \"b\"\n", None),
            (2, None, None, None), (3, [None], "", "\u00e9 /"), (4, [], "x", "x")]
    msgs = spark.createDataFrame(rows, "msg_id LONG, tags ARRAY<STRING>, sent_text STRING, flow_text STRING")
    found = {r.msg_id: r.doc for r in segments.sparse_messages(msgs).collect()}
    assert found == {1: r'{"tags":["45","90"],"texts":{"sent_text":"a \"b\"\n"}}', 2: '{"texts":{}}',
                     3: '{"tags":[],"texts":{"sent_text":"","flow_text":"\u00e9 /"}}',
                     4: '{"tags":[],"texts":{"sent_text":"x","flow_text":"x"}}'}
