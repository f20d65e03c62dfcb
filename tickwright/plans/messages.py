"""Jobs over JSON traffic messages: parsing into typed tables, projections, flattening and column jobs.

A message is one distinct ``msg_id`` (re-deliveries are identical rows).  A payload counts as parsed
only when it is exactly one complete JSON object; everything else is ``malformed``.  Field names are
case-sensitive and a key given twice in one object resolves to its later value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import columns as col_fns
from tickwright.functions import json as js
from tickwright.operators.prints import dedup_prints
from tickwright.session import apply_job_settings, scratch_path
from tickwright.sources.tables import read_table

SEARCH_FIELD = "name"


def distinct_messages(messages: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``msg_id`` with ``columns``."""
    return dedup_prints(messages, columns, key="msg_id")


def _messages(spark: SparkSession, base: str, columns: list[str], kinds: list[str] | None = None) -> DataFrame:
    apply_job_settings(spark)
    msgs = read_table(spark, base, "messages")
    if kinds is not None:
        msgs = msgs.where(F.col("kind").isin(kinds))
    return distinct_messages(msgs, columns)


def with_doc(msgs: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``doc``: the parsed payload object, or null when malformed."""
    return msgs.withColumn("doc", js.parse_object(F.col(payload)))


def _optional_string_ok(doc: Column, path: str) -> Column:
    t = js.json_type(doc, path)
    return t.isNull() | t.isin("VOID", "STRING")


def vehicle_ok(doc: Column) -> Column:
    """A vehicle needs ``numb`` as a string; ``color`` and ``ptype``, when present and not null, are strings."""
    ok = ((js.json_type(doc, "$.numb") == "STRING")
          & _optional_string_ok(doc, "$.color") & _optional_string_ok(doc, "$.ptype"))
    return F.coalesce(ok, F.lit(False))


def message_status(parsed: DataFrame) -> DataFrame:
    """Add ``status``: ``malformed``, ``missing_required`` (vehicles only) or ``ok``."""
    status = (F.when(F.col("doc").isNull(), F.lit("malformed"))
              .when((F.col("kind") == "vehicle") & ~vehicle_ok(F.col("doc")), F.lit("missing_required"))
              .otherwise(F.lit("ok")))
    return parsed.withColumn("status", status)


# ---------------------------------------------------------------- typed records per kind


def vehicles(parsed: DataFrame) -> DataFrame:
    doc = F.col("doc")
    return parsed.select("msg_id", js.get_string(doc, "$.numb").alias("numb"),
                         js.get_string(doc, "$.color").alias("color"), js.get_string(doc, "$.ptype").alias("ptype"))


def persons(parsed: DataFrame) -> DataFrame:
    doc = F.col("doc")
    return parsed.select("msg_id", js.get_string(doc, "$.name").alias("name"),
                         js.get_integer(doc, "$.age").alias("age"), js.get_double(doc, "$.weight").alias("weight"),
                         js.get_string(doc, "$.spouse.person.name").alias("spouse_name"),
                         js.get_integer(doc, "$.spouse.person.age").alias("spouse_age"))


def region_entries(parsed: DataFrame) -> DataFrame:
    """One row per (message, area) of the ``areas`` object, the later of two equal keys winning."""
    entries = parsed.select("msg_id", F.explode(js.get_object_map(F.col("doc"), "$.areas")).alias("area", "_v"))
    v = F.col("_v")
    ids = F.transform(js.get_array(v, "$.vehSet"), lambda e: js.get_integer(e, "$"))
    veh = F.array_sort(F.array_distinct(F.array_compact(ids)))
    return entries.select("msg_id", "area", js.get_integer(v, "$.flow").alias("flow"),
                          js.get_integer(v, "$.cumFlow", "bigint").alias("cum_flow"),
                          F.coalesce(veh, F.array().cast("array<int>")).alias("veh_set"))


def area_flows(parsed: DataFrame) -> DataFrame:
    """``msg_id, flows``: area -> flow of each region message; null when there is no ``areas`` object."""
    flows = F.transform_values(js.get_object_map(F.col("doc"), "$.areas"),
                               lambda _, v: js.get_integer(v, "$.flow"))
    return parsed.select("msg_id", flows.alias("flows"))


def envelope_headers(parsed: DataFrame) -> DataFrame:
    doc = F.col("doc")
    data = js.get_array(doc, "$.data")
    return parsed.select("msg_id", js.get_integer(doc, "$.tstamp", "bigint").alias("tstamp"),
                         js.get_string(doc, "$.msg").alias("msg"),
                         js.get_integer(doc, "$.data[0].flow").alias("first_flow"),
                         F.when(data.isNotNull(), F.size(data)).alias("n_data"))


def envelope_entries(parsed: DataFrame) -> DataFrame:
    """One row per element of the ``data`` array with its position and the envelope's ``tstamp``."""
    doc = F.col("doc")
    rows = parsed.select("msg_id", js.get_integer(doc, "$.tstamp", "bigint").alias("tstamp"),
                         F.posexplode(js.get_array(doc, "$.data")).alias("idx", "_e"))
    e = F.col("_e")
    return rows.select("msg_id", F.col("idx").cast("int").alias("idx"), "tstamp",
                       js.get_integer(e, "$.flow").alias("flow"), js.get_double(e, "$.tindex").alias("tindex"),
                       js.get_double(e, "$.ttime").alias("ttime"))


def projects(parsed: DataFrame) -> DataFrame:
    doc = F.col("doc")
    return parsed.select("msg_id", js.get_string(doc, "$.name").alias("name"),
                         js.get_string(doc, "$.startDate").alias("start_date"),
                         js.get_string(doc, "$.lang.name").alias("lang_name"),
                         js.get_double(doc, "$.lang.version").alias("lang_version"))


def project_members(parsed: DataFrame) -> DataFrame:
    """One row per member of each team of each project document."""
    doc = F.col("doc")
    teams = parsed.select("msg_id", js.get_string(doc, "$.name").alias("project"),
                          F.posexplode(js.get_array(doc, "$.teams")).alias("team_idx", "_t"))
    members = teams.select("msg_id", "project", "team_idx", js.get_string(F.col("_t"), "$.role").alias("role"),
                           F.posexplode(js.get_array(F.col("_t"), "$.members")).alias("member_idx", "_m"))
    m = F.col("_m")
    return members.select("msg_id", "project", F.col("team_idx").cast("int").alias("team_idx"), "role",
                          F.col("member_idx").cast("int").alias("member_idx"),
                          js.get_string(m, "$.name").alias("member_name"),
                          js.get_double(m, "$.experience").alias("experience"))


TYPED_TABLES = {
    "vehicle": [("vehicles", vehicles)],
    "person": [("persons", persons)],
    "region": [("region_entries", region_entries)],
    "envelope": [("envelopes", envelope_headers), ("envelope_entries", envelope_entries)],
    "project": [("projects", projects), ("project_members", project_members)],
}


# Folders of the staged messages besides those named after a kind.
REJECTED, UNTYPED = "rejected", "untyped"
STAGED_SCHEMA = "msg_id BIGINT, kind STRING, status STRING, payload STRING, doc VARIANT, part STRING"


def stage_messages(messages: DataFrame, path: str) -> DataFrame:
    """Parse each distinct message once and store it in the part of the table that reads it.

    ``part`` is the kind of an ``ok`` message that has typed tables, ``untyped`` for other ``ok`` messages and ``rejected``
    for the rest.  Only rejected messages keep their ``payload`` text; the others have ``doc``.
    """
    parsed = message_status(with_doc(distinct_messages(messages, ["kind", "payload"])))
    ok = F.col("status") == "ok"
    part = F.when(~ok, REJECTED).when(F.col("kind").isin(list(TYPED_TABLES)), F.col("kind")).otherwise(UNTYPED)
    (parsed.select("msg_id", "kind", "status", F.when(~ok, F.col("payload")).alias("payload"), F.when(ok, F.col("doc")).alias("doc"),
                   part.alias("part"))
     .write.mode("errorifexists").partitionBy("part").parquet(path))
    return messages.sparkSession.read.schema(STAGED_SCHEMA).parquet(path)


def ingest_messages(messages: DataFrame, out_root: str) -> DataFrame:
    """Parse messages once, write ``ok`` ones to one typed table per kind and the rest to ``rejects``.

    The parsed messages are staged by kind and status, so each table reads its own part only.  Returns
    ``msg_id, kind, status`` for every message.
    """
    staged = stage_messages(messages, f"{out_root}/staged")
    for kind, tables in TYPED_TABLES.items():
        of_kind = staged.where(F.col("part") == kind)
        for name, build in tables:
            build(of_kind).write.mode("errorifexists").parquet(f"{out_root}/{name}")
    (staged.where(F.col("part") == REJECTED).select("msg_id", "kind", "payload", "status")
     .write.mode("errorifexists").parquet(f"{out_root}/rejects"))
    return staged.select("msg_id", "kind", "status")


# ---------------------------------------------------------------- registered jobs


def message_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Status of every message, with ok messages written to typed tables and the rest to a reject table."""
    apply_job_settings(spark)
    return ingest_messages(read_table(spark, base, "messages"), scratch_path(spark, "message_ingest"))


def json_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle messages parsed into typed records; rejected messages are left out (see :func:`vehicle_rejects`)."""
    parsed = message_status(with_doc(_messages(spark, base, ["kind", "payload"], ["vehicle"])))
    return vehicles(parsed.where(F.col("status") == "ok"))


def vehicle_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle messages that were rejected, with ``msg_id``, ``payload`` and ``reason``."""
    parsed = message_status(with_doc(_messages(spark, base, ["kind", "payload"], ["vehicle"])))
    return parsed.where(F.col("status") != "ok").select("msg_id", "payload", F.col("status").alias("reason"))


def json_project(spark: SparkSession, base: str) -> DataFrame:
    """From envelope messages: the ``msg`` string, ``flow`` of the first data element and the data length."""
    parsed = with_doc(_messages(spark, base, ["kind", "payload"], ["envelope"]))
    return envelope_headers(parsed).select("msg_id", "msg", "first_flow", "n_data")


def json_deep_search(spark: SparkSession, base: str, field: str = SEARCH_FIELD) -> DataFrame:
    """Every member named ``name`` at any depth of person and project documents, and the first one."""
    parsed = with_doc(_messages(spark, base, ["kind", "payload"], ["person", "project"]))
    return js.find_members(spark, parsed, field, "msg_id", "doc")


def json_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Region messages split into one row per area, vehicle sets distinct and sorted."""
    return region_entries(with_doc(_messages(spark, base, ["kind", "payload"], ["region"])))


def entries_to_map(spark: SparkSession, base: str) -> DataFrame:
    """Region messages as a map from area to flow; a repeated area keeps its last value."""
    return area_flows(with_doc(_messages(spark, base, ["kind", "payload"], ["region"])))


def envelope_explode(spark: SparkSession, base: str) -> DataFrame:
    """Envelope messages as one row per measurement entry with the envelope's timestamp."""
    return envelope_entries(with_doc(_messages(spark, base, ["kind", "payload"], ["envelope"])))


def project_members_job(spark: SparkSession, base: str) -> DataFrame:
    """Project documents flattened into one row per team member."""
    return project_members(with_doc(_messages(spark, base, ["kind", "payload"], ["project"])))


def region_flow_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per area: messages reporting it, their total flow and the distinct vehicles over all entries."""
    entries = json_flatten(spark, base)
    totals = entries.groupBy("area").agg(F.count(F.lit(1)).alias("n_msgs"),
                                         F.coalesce(F.sum("flow"), F.lit(0)).cast("bigint").alias("total_flow"))
    vehicles_seen = (entries.select("area", F.explode("veh_set").alias("veh"))
                     .groupBy("area").agg(F.count_distinct("veh").alias("n_vehicles")))
    return (totals.join(vehicles_seen, "area", "left")
            .select("area", "n_msgs", "total_flow", F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles")))


def approx_region_vehicles(spark: SparkSession, base: str) -> DataFrame:
    """Per area: exact messages and approximate distinct vehicles (HyperLogLog++, 1% standard error)."""
    entries = json_flatten(spark, base)
    counts = entries.groupBy("area").agg(F.count(F.lit(1)).alias("n_msgs"))
    approx = (entries.select("area", F.explode("veh_set").alias("veh"))
              .groupBy("area").agg(F.approx_count_distinct("veh", 0.01).alias("n_vehicles")))
    return (counts.join(approx, "area", "left")
            .select("area", "n_msgs", F.coalesce("n_vehicles", F.lit(0)).cast("bigint").alias("n_vehicles")))


def normalize_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Send times from mixed text formats and epoch milliseconds as timestamps, UTC text and milliseconds."""
    msgs = _messages(spark, base, ["tstamp", "sent_text"])
    return col_fns.normalize_timestamps(msgs).select("msg_id", "sent_ts", "sent_ms", "sent_fmt", "tstamp_ts")


def interval_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Time left from each message's send time to the next five-minute boundary."""
    msgs = _messages(spark, base, ["tstamp"]).where(F.col("tstamp").isNotNull())
    wait = col_fns.interval_wait(F.col("tstamp"))
    return msgs.select("msg_id", "tstamp", wait.alias("wait_ms"), (F.col("tstamp") + wait).alias("next_ms"))


def recover_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Flow counts parsed from text, divided by the tag count and signed, with the failing step recorded."""
    msgs = _messages(spark, base, ["flow_text", "tags"])
    return col_fns.recover_numeric(msgs).select("msg_id", "flow", "per_tag", "sign", "error")


def concat_strings(spark: SparkSession, base: str) -> DataFrame:
    """Each message's tags joined in order with no separator."""
    msgs = _messages(spark, base, ["tags"]).where(F.col("tags").isNotNull())
    return msgs.select("msg_id", col_fns.concat_strings(F.col("tags")).alias("joined"))


# ---------------------------------------------------------------- SQL restatements (DuckDB dialect)

INTERVAL_ALIGNMENT_SQL = """SELECT msg_id, tstamp, 300000 - ((tstamp % 300000) + 300000) % 300000 AS wait_ms,
       tstamp + 300000 - ((tstamp % 300000) + 300000) % 300000 AS next_ms
FROM (SELECT DISTINCT msg_id, tstamp FROM messages) WHERE tstamp IS NOT NULL"""
CONCAT_STRINGS_SQL = """SELECT msg_id, array_to_string(list_filter(tags, lambda x: x IS NOT NULL), '') AS joined
FROM (SELECT DISTINCT msg_id, tags FROM messages) WHERE tags IS NOT NULL"""

SQL = {
    "interval_alignment": INTERVAL_ALIGNMENT_SQL,
    "concat_strings": CONCAT_STRINGS_SQL,
}
