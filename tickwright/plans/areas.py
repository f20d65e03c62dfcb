"""Each area's latest traffic in the cell store, kept from region messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.plans import cell_store, messages
from tickwright.session import apply_job_settings, scratch_path
from tickwright.sources.tables import COUNTERS_SCHEMA, read_table

FAMILY = "flow"
COUNTER = "count"


def update_area_store(spark: SparkSession, root: str, msgs: DataFrame) -> None:
    """Put the newest flow and cumulative flow of each area of ``msgs`` and count the area's messages.

    Newest is the greatest message time, then the greatest id.  A value's version is its message's time, so an older
    message never replaces it; messages without a time only count.  Counted messages are recorded by id: a rerun with
    the same messages changes nothing.
    """
    apply_job_settings(spark)
    regions = messages.distinct_messages(msgs.where(F.col("kind") == "region"), ["kind", "payload", "tstamp"])
    entries = messages.region_entries(messages.with_doc(regions)).join(regions.select("msg_id", "tstamp"), "msg_id")

    values = F.explode(F.array(*(F.struct(F.lit(q).alias("qualifier"), F.col(c).cast("string").alias("text"))
                                 for c, q in (("flow", "cur"), ("cum_flow", "cum")))))
    dated = (entries.where(F.col("tstamp").isNotNull()).select("area", "tstamp", "msg_id", values.alias("_v"))
             .where(F.col("_v.text").isNotNull()))
    # The message id goes with the value, so that it also decides against values of other runs.
    cell_store.apply_puts(spark, f"{root}/cells", dated.select(
        F.col("area").cast("binary").alias("row_key"), F.lit(FAMILY).alias("family"), "_v.qualifier", F.col("tstamp").alias("version"),
        F.col("msg_id").alias("tie"), F.col("_v.text").cast("binary").alias("value")))

    counted = entries.select(F.col("msg_id").alias("delta_id"), F.col("area").cast("binary").alias("row_key"),
                             F.lit(FAMILY).alias("family"), F.lit(COUNTER).alias("qualifier"), F.lit(1).cast("bigint").alias("delta"))
    cell_store.apply_deltas(spark, f"{root}/counters", counted)


def read_area_store(spark: SparkSession, root: str) -> DataFrame:
    """``area, cur, cum, updates`` of every area in the store."""
    def value(qualifier: str, kind: str):
        text = F.max(F.when(F.col("qualifier") == qualifier, F.col("value").cast("string")))
        return text.cast(kind).alias(qualifier)

    latest = (cell_store.read_cells(spark, f"{root}/cells").where(F.col("family") == FAMILY)
              .groupBy("row_key").agg(value("cur", "int"), value("cum", "bigint")))
    updates = cell_store.read_version(spark, f"{root}/counters", "counters", COUNTERS_SCHEMA)
    return (updates.where((F.col("family") == FAMILY) & (F.col("qualifier") == COUNTER)).join(latest, "row_key", "left")
            .select(F.col("row_key").cast("string").alias("area"), "cur", "cum", F.col("value").alias("updates")))


def region_store_update(spark: SparkSession, base: str) -> DataFrame:
    """Keep each area's latest flow, cumulative flow and message count in a new store and read them back."""
    root = scratch_path(spark, "region_store_update")
    update_area_store(spark, root, read_table(spark, base, "messages"))
    return read_area_store(spark, root)
