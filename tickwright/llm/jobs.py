"""The jobs of this package over a folder of Parquet tables.

Each takes a session and the folder and returns a table with one row for each document or page unless it
says otherwise.  The operators do the work; a job chooses their parameters and the columns to report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import decontamination, language_id, main_text, mixing, near_duplicates, quality, secret_spans, sharding, top_vectors, url_filter, word_model
from tickwright.llm.text import documents

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def _held_out(parts: int) -> Column:
    """Whether a document is kept apart from training: the CRC-32 of its id as text leaves 2 modulo ``parts``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == 2


def near_duplicate_sets(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its set of near duplicates."""
    return near_duplicates.near_duplicates(documents(spark, base))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = documents(spark, base).select("doc_id", "text", "source")
    mixed = mixing.with_copies(docs, keep=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shuffle the documents into shards of equal row counts; ``size`` is a text's bytes and 8 more."""
    rows = documents(spark, base).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    return sharding.with_shards(rows, ["doc_id", "text_crc32"]).select(
        "doc.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Each document's counts, log perplexity with its language's band, and whether the quality rules keep it."""
    judged = quality.with_verdict(documents(spark, base), ["doc_id"])
    return judged.select("doc.doc_id", *(f"measure.{c}" for c in quality.COUNTS), "base_failed", "kept",
                         "measure.log_perplexity", "lower", "upper")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, one row for each document and item."""
    return decontamination.benchmark_matches(documents(spark, base), documents(spark, base, "benchmark"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Each document's main language, its share of the text, and the whole mixture; ``und`` without letters.

    The models learn from the labels of three quarters of the documents; ``held_out`` marks the others.
    """
    docs = documents(spark, base)
    model = language_id.fit(docs.where(~_held_out(4)))
    found = docs.select("doc_id", _held_out(4).alias("held_out"), language_id.languages(F.col("text"), model, docs).alias("languages"))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", "held_out", F.coalesce(main["lang"], F.lit(language_id.UNKNOWN)).alias("lang_pred"),
                        F.coalesce(main["share"], F.lit(0.0)).alias("score"), "languages")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Each document's secrets as ``kind:start:end``, counts by known form, and a digest of those forms' spans."""
    found = documents(spark, base).select("doc_id", secret_spans.secrets(spark, F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("found", lambda x: x["kind"] != "random")
    counts = [count(kind) for kind in secret_spans.KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"), counts[3])


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page and its number of characters."""
    pages = documents(spark, base, "pages")
    text = main_text.extracted(F.col("html"), main_text.tag_costs(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block each page's URL by rule or, where none fits, by its characters."""
    pages = documents(spark, base, "pages").select("page_id", "url")
    return url_filter.judged(pages, URL_RULES).select("page.page_id", "host", "path", "rule", "verdict", "score")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of each document under a bigram model of six sevenths of them; ``held_out`` marks the others."""
    scored = word_model.score_texts(documents(spark, base), ~_held_out(7))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth one, in whole steps of 1/1024; null and non-finite ones take no part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = documents(spark, base, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    found = top_vectors.top_vectors(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
