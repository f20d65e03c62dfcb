"""Typed readers for the project's Parquet tables.

Every table is read with an explicit schema so codes with leading zeros stay text and nothing is
inferred from values.  Column selection and filters applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICKS_SCHEMA = ("date DATE, code STRING, time STRING, dtype INT, price DOUBLE, volume INT, "
                "amount BIGINT, seq BIGINT, recv_ts TIMESTAMP_NTZ")
PRICE_LIMITS_SCHEMA = "date DATE, code STRING, ref_price DOUBLE, up_limit DOUBLE, down_limit DOUBLE"
TICK_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
INSTRUMENTS_SCHEMA = "list_pos BIGINT, code STRING, name STRING, board STRING, listed DATE"
CELLS_SCHEMA = "row_key BINARY, family STRING, qualifier STRING, version BIGINT, value BINARY"
COUNTERS_SCHEMA = "row_key BINARY, family STRING, qualifier STRING, value BIGINT"
COUNTER_DELTAS_SCHEMA = "delta_id BIGINT, row_key BINARY, family STRING, qualifier STRING, delta BIGINT"
SEGMENTS_SCHEMA = "ID BIGINT, LENGTH DECIMAL(12,2), NAME STRING"
MESSAGES_SCHEMA = ("msg_id BIGINT, tstamp BIGINT, sent_text STRING, kind STRING, payload STRING, "
                   "flow_text STRING, tags ARRAY<STRING>")

SCHEMAS = {
    "ticks": TICKS_SCHEMA,
    "price_limits": PRICE_LIMITS_SCHEMA,
    "tick_lines": TICK_LINES_SCHEMA,
    "instruments": INSTRUMENTS_SCHEMA,
    "cells": CELLS_SCHEMA,
    "cell_puts": CELLS_SCHEMA,
    "counters": COUNTERS_SCHEMA,
    "counter_deltas": COUNTER_DELTAS_SCHEMA,
    "segments": SEGMENTS_SCHEMA,
    "messages": MESSAGES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` (the files ``<base>/<name>.parquet``) as a stream of arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(base)
