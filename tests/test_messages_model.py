"""Message jobs over a whole table against plain-Python models written from the job descriptions."""

import datetime as dt
import json
import re
import unicodedata

import pytest

from tickwright.plans import messages as msg
from tickwright.session import apply_job_settings


def _no_constants(name):
    raise ValueError(name)


def parse(payload):
    """The payload as a dict when it is exactly one complete JSON object, else None."""
    if payload is None:
        return None
    try:
        doc = json.loads(payload, parse_constant=_no_constants)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_int(v, bits=32):
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def as_float(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def as_str(v):
    return v if isinstance(v, str) else None


@pytest.fixture(scope="module")
def table(spark, sf001):
    apply_job_settings(spark)
    pdf = spark.read.parquet(f"{sf001}/messages.parquet").toPandas().drop_duplicates("msg_id")
    return [r._asdict() for r in pdf.itertuples(index=False)]


def test_status(spark, sf001, table):
    def status(r):
        doc = parse(r["payload"])
        if doc is None:
            return "malformed"
        if r["kind"] == "vehicle":
            ok = isinstance(doc.get("numb"), str) and all(
                doc.get(k) is None or isinstance(doc.get(k), str) for k in ("color", "ptype"))
            if not ok:
                return "missing_required"
        return "ok"
    expected = {(r["msg_id"], r["kind"], status(r)) for r in table}
    got = {(r.msg_id, r.kind, r.status) for r in msg.message_ingest(spark, sf001).collect()}
    assert got == expected


def test_flatten_and_maps(spark, sf001, table):
    entries, maps = set(), {}
    for r in table:
        if r["kind"] != "region":
            continue
        doc = parse(r["payload"])
        areas = doc.get("areas") if doc else None
        maps[r["msg_id"]] = ({k: as_int(v.get("flow")) if isinstance(v, dict) else None for k, v in areas.items()}
                             if isinstance(areas, dict) else None)
        if isinstance(areas, dict):
            for area, v in areas.items():
                v = v if isinstance(v, dict) else {}
                vs = v.get("vehSet")
                ids = sorted({as_int(x) for x in vs if as_int(x) is not None}) if isinstance(vs, list) else []
                entries.add((r["msg_id"], area, as_int(v.get("flow")), as_int(v.get("cumFlow"), 64), tuple(ids)))
    got = {(r.msg_id, r.area, r.flow, r.cum_flow, tuple(r.veh_set)) for r in msg.json_flatten(spark, sf001).collect()}
    assert got == entries
    got_maps = {r.msg_id: r.flows for r in msg.entries_to_map(spark, sf001).collect()}
    assert got_maps == maps


def test_envelopes_and_projects(spark, sf001, table):
    heads, rows, members = set(), set(), set()
    for r in table:
        doc = parse(r["payload"])
        if r["kind"] == "envelope":
            data = doc.get("data") if doc else None
            first = data[0].get("flow") if isinstance(data, list) and data and isinstance(data[0], dict) else None
            heads.add((r["msg_id"], as_str(doc.get("msg")) if doc else None, as_int(first),
                       len(data) if isinstance(data, list) else None))
            if doc and isinstance(data, list):
                for i, e in enumerate(data):
                    e = e if isinstance(e, dict) else {}
                    rows.add((r["msg_id"], i, as_int(doc.get("tstamp"), 64), as_int(e.get("flow")),
                              as_float(e.get("tindex")), as_float(e.get("ttime"))))
        if r["kind"] == "project" and doc:
            teams = doc.get("teams")
            for ti, t in enumerate(teams if isinstance(teams, list) else []):
                t = t if isinstance(t, dict) else {}
                ms = t.get("members")
                for mi, m in enumerate(ms if isinstance(ms, list) else []):
                    m = m if isinstance(m, dict) else {}
                    members.add((r["msg_id"], as_str(doc.get("name")), ti, as_str(t.get("role")), mi,
                                 as_str(m.get("name")), as_float(m.get("experience"))))
    assert {tuple(r) for r in msg.json_project(spark, sf001).collect()} == heads
    assert {tuple(r) for r in msg.envelope_explode(spark, sf001).collect()} == rows
    assert {tuple(r) for r in msg.project_members_job(spark, sf001).collect()} == members


def test_timestamps_and_numbers(spark, sf001, table):
    def instant(s):
        if s is None:
            return None
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", s, re.ASCII):
            text = s + "+00:00"
        elif re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", s, re.ASCII):
            text = s.replace("Z", "+00:00")
            if "." in text:
                head, rest = text.split(".", 1)
                digits = re.match(r"\d+", rest).group(0)
                text = head + "." + (digits + "000000")[:6] + rest[len(digits):]
        elif re.fullmatch(r"[0-9]+", s):
            return int(s)
        else:
            return None
        try:
            t = dt.datetime.fromisoformat(text.replace(" ", "T"))
        except ValueError:
            return None
        return int(t.timestamp() * 1000) if t.microsecond == 0 else \
            int(t.replace(microsecond=0).timestamp()) * 1000 + t.microsecond // 1000

    got = {r.msg_id: r.sent_ms for r in msg.normalize_timestamps(spark, sf001).collect()}
    assert got == {r["msg_id"]: instant(r["sent_text"]) for r in table}

    def flow(s):
        if s is None or not re.fullmatch(r"[+-]?\d+", s) or not all(
                c in "+-" or unicodedata.category(c) == "Nd" for c in s):
            return None
        v = int("".join(c if c in "+-" else str(unicodedata.decimal(c)) for c in s))
        return v if -2**31 <= v < 2**31 else None

    expected = {}
    for r in table:
        f = flow(r["flow_text"])
        tags = r["tags"]
        n = len(tags) if tags is not None else 0
        if f is None:
            expected[r["msg_id"]] = (None, None, None, "parse")
        elif n == 0:
            expected[r["msg_id"]] = (f, None, 1 if f >= 0 else -1, "divide")
        else:
            expected[r["msg_id"]] = (f, int(f / n), 1 if f >= 0 else -1, None)
    got = {r.msg_id: (r.flow, r.per_tag, r.sign, r.error) for r in msg.recover_numeric(spark, sf001).collect()}
    assert got == expected


def test_staged_messages_lie_in_the_part_that_reads_them(spark, odd, tmp_dir):
    messages = spark.read.parquet(f"{odd}/messages.parquet")
    status = msg.ingest_messages(messages, f"{tmp_dir}/out")
    staged = spark.read.schema(msg.STAGED_SCHEMA).parquet(f"{tmp_dir}/out/staged")
    assert staged.count() == status.count() == messages.select("msg_id", "kind", "payload").distinct().count()
    assert staged.where("(part = 'rejected') != (status != 'ok')").count() == 0
    assert staged.where("part NOT IN ('rejected', 'untyped') AND part != kind").count() == 0
    assert staged.where("(doc IS NULL) != (part = 'rejected')").count() == 0
    rejects = spark.read.parquet(f"{tmp_dir}/out/rejects")
    assert rejects.count() == status.where("status != 'ok'").count()
    vehicles = spark.read.parquet(f"{tmp_dir}/out/vehicles")
    assert vehicles.count() == status.where("kind = 'vehicle' AND status = 'ok'").count()


def test_ingest_of_no_messages_writes_empty_tables(spark, odd, tmp_dir):
    none = spark.read.parquet(f"{odd}/messages.parquet").limit(0)
    assert msg.ingest_messages(none, f"{tmp_dir}/out").count() == 0
    assert spark.read.parquet(f"{tmp_dir}/out/vehicles").count() == 0


def test_vehicle_rejects_are_the_vehicles_without_a_record(spark, odd):
    rejected = {r.msg_id for r in msg.vehicle_rejects(spark, odd).collect()}
    kept = {r.msg_id for r in msg.json_ingest(spark, odd).collect()}
    vehicles = {r.msg_id for r in spark.read.parquet(f"{odd}/messages.parquet").where("kind = 'vehicle'").collect()}
    assert rejected and not rejected & kept
    assert rejected | kept == vehicles
