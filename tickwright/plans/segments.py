"""Road-segment extraction from a relational database, and table-to-JSON jobs.

``segments`` lives in a database as ``ID BIGINT NOT NULL PRIMARY KEY, LENGTH DECIMAL(12,2),
NAME VARCHAR(64)``.  Extraction reads it in parallel ID ranges, lower-cases the labels and stores
lengths as doubles in Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions import columns as col_fns
from tickwright.functions import json as js
from tickwright.operators.ranking import with_row_number
from tickwright.plans.messages import distinct_messages, with_doc
from tickwright.session import apply_job_settings
from tickwright.sources.jdbc import CatalogSource, JdbcSource, query_lowercase
from tickwright.sources.tables import read_table

LONG_SEGMENTS_SQL = "SELECT ID, LENGTH, NAME FROM segments WHERE LENGTH > 100"
UPPER_NAMES_SQL = 'SELECT ID, NAME, LENGTH, UPPER(NAME) AS "name" FROM segments'
BATCH_ROWS = 1000


def long_segments(spark: SparkSession, source: JdbcSource | CatalogSource) -> DataFrame:
    """Segments longer than 100, filtered by the database, as ``id, length, name``."""
    return query_lowercase(spark, source, LONG_SEGMENTS_SQL, "ID").select("id", "length", "name")


def upper_names(spark: SparkSession, source: JdbcSource | CatalogSource, sql: str = UPPER_NAMES_SQL) -> DataFrame:
    """A query whose labels differ only in case: lower-casing keeps the later ``name`` column."""
    return query_lowercase(spark, source, sql, "ID")


def extract_segments(spark: SparkSession, source: JdbcSource | CatalogSource, out_path: str) -> DataFrame:
    """Copy the segment table into Parquet at ``out_path`` with lower-case labels and double lengths."""
    table = query_lowercase(spark, source, "SELECT ID, LENGTH, NAME FROM segments", "ID")
    col_fns.decimals_to_double(table).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema("id BIGINT, length DOUBLE, name STRING").parquet(out_path)


def decimals_to_double(spark: SparkSession, base: str) -> DataFrame:
    """The segment table with decimal lengths converted to doubles, labels unchanged."""
    return col_fns.decimals_to_double(read_table(spark, base, "segments"))


def json_batches(spark: SparkSession, base: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """Segments packed in ID order into JSON array documents of at most ``batch_rows`` objects.

    Each row becomes ``{"id":..,"length":..,"name":..}`` with null fields left out; a batch is a
    bounded group, so assembling its document never gathers more than ``batch_rows`` rows.
    """
    seg = read_table(spark, base, "segments").select(F.col("ID").alias("id"), F.col("LENGTH").alias("length"),
                                                    F.col("NAME").alias("name"))
    ranked = with_row_number(seg, [F.col("id")], "_rank")
    batched = ranked.withColumn("batch_no", F.floor((F.col("_rank") - 1) / batch_rows).cast("bigint"))
    doc = F.to_json(F.sort_array(F.collect_list(F.struct("id", "length", "name"))), {"ignoreNullFields": "true"})
    return batched.groupBy("batch_no").agg(F.count(F.lit(1)).alias("n_rows"), doc.alias("doc"))


def envelope_batches(batches: DataFrame, tstamp_ms: int, msg: str) -> DataFrame:
    """Wrap each batch document as ``{"tstamp":..,"data":[...],"msg":..}`` (batch rows unchanged inside)."""
    doc = F.concat(F.lit('{"tstamp":' + str(int(tstamp_ms)) + ',"data":'), F.col("doc"),
                   F.lit(',"msg":'), F.to_json(F.array(F.lit(msg))).substr(F.lit(2), F.length(F.to_json(F.array(F.lit(msg)))) - 2),
                   F.lit("}"))
    return batches.withColumn("doc", doc)


def _instrument_fields() -> list:
    return [F.col("code"), F.col("name"), F.col("board"), F.col("listed").cast("string").alias("listed")]


def json_export(spark: SparkSession, base: str) -> DataFrame:
    """Each instrument-list line as compact JSON, null fields left out."""
    inst = read_table(spark, base, "instruments")
    return inst.select("list_pos", js.to_compact_json(_instrument_fields()).alias("doc"))


def json_export_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Each instrument-list line as compact JSON, null fields written as null."""
    inst = read_table(spark, base, "instruments")
    return inst.select("list_pos", js.to_compact_json(_instrument_fields(), keep_nulls=True).alias("doc"))


def json_export_sparse(spark: SparkSession, base: str) -> DataFrame:
    """Each message's tags and original texts as compact JSON, absent list elements and map entries left out."""
    return sparse_messages(read_table(spark, base, "messages"))


def sparse_messages(msgs: DataFrame) -> DataFrame:
    names = ["sent_text", "flow_text"]
    texts = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*names))
    fields = [F.filter("tags", lambda tag: tag.isNotNull()).alias("tags"),
              F.map_filter(texts, lambda _, value: value.isNotNull()).alias("texts")]
    return distinct_messages(msgs, ["tags", *names]).select("msg_id", js.to_compact_json(fields).alias("doc"))


def json_export_pretty(spark: SparkSession, base: str) -> DataFrame:
    """Instrument-list lines and messages as indented JSON documents (``source, id, doc``)."""
    apply_job_settings(spark)
    inst = read_table(spark, base, "instruments")
    inst_docs = inst.select(F.lit("instruments").alias("source"), F.col("list_pos").alias("id"),
                            js.to_pretty_json(F.struct("list_pos", *_instrument_fields())).alias("doc"))
    msgs = with_doc(distinct_messages(read_table(spark, base, "messages"), ["tstamp", "kind", "payload", "tags"]))
    msg_docs = msgs.select(F.lit("messages").alias("source"), F.col("msg_id").alias("id"),
                           js.to_pretty_json(F.struct("msg_id", "kind", "tstamp", "tags",
                                                      F.col("doc").alias("payload"))).alias("doc"))
    return inst_docs.unionByName(msg_docs)


# ---------------------------------------------------------------- SQL restatements (DuckDB dialect)

DECIMALS_TO_DOUBLE_SQL = "SELECT ID, CAST(LENGTH AS DOUBLE) AS LENGTH, NAME FROM segments"

SQL = {
    "decimals_to_double": DECIMALS_TO_DOUBLE_SQL,
}
