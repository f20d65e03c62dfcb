"""From raw documents to shuffled training shards, in five stages.

Each stage takes the documents that the one before kept and returns those that go on, with the same columns; the last
adds ``shard`` and ``slot``.  ``run`` writes every stage's result to the session's shared checkpoint folder and reads it
back, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.llm import decontamination, mixing, near_duplicates, quality, sharding
from tickwright.llm.text import documents
from tickwright.session import scratch_path

# Texts can be long, so few of them are handed to Python at once.
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts that are too short, repeat themselves or don't read like their language."""
    _bound_batches(spark)
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each set of near duplicates."""
    _bound_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table, whole or edited."""
    _bound_batches(spark)
    return decontamination.drop_contaminated(docs, documents(spark, base, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mix(docs)


def sharded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Shuffle the documents and give each its shard and slot."""
    return sharding.with_shards(docs, ["doc_id", "text"]).select("doc.*", "shard", "slot")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in folder ``base``."""
    docs = documents(spark, base)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
