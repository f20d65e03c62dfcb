"""Quality rules for documents: simple counts and language-specific perplexity bands.

A text fails the simple rules if it has too few words or mostly repeats itself.  The others are judged by a character
language model (``char_model``) that Spark counts over all different texts.  In each language most texts have nearly the
same log perplexity, apart from chance that shrinks with the square root of the length.  The median and
the quartiles of that chance over the different texts of a language give its band for a text of any length; texts above the band
don't read like the language, texts below it are formulaic.

Copies and near copies of a text count once, or a large group of them would become the measure of its language.  They are told by
the least and greatest hash of a text's passages, which most small changes leave as they are.  Copies that are missed can still
crowd a band, so none is much narrower than those of other languages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickwright.llm import char_model
from tickwright.llm.text import cut_lineage, text_key, utf8

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
# Half width of a band: so many standard deviations of chance, and a difference in log perplexity that always passes.
BAND_DEVIATIONS = 5.0
BAND_SLACK = 0.02
# The chance of a language counts as at least this share of what is usual among languages.
MIN_CHANCE_SHARE = 0.75
# Between the quartiles of a normal distribution lie so many standard deviations.
_QUARTILE_RANGE = 1.349
_CHARS_AT_ONCE = 1 << 22
# Bytes of a passage, and an odd base and factor for its hash.
_PASSAGE = 40
_BASE, _FACTOR = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
HASHES = ("least", "greatest")


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a window of three words which the text has twice or more."""
    if len(words) <= WINDOW_WORDS:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = ids[:-2]
    for next_ids in (ids[1:-1], ids[2:]):
        windows = np.unique(windows * len(numbers) + next_ids, return_inverse=True)[1]
    again = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), bool)
    for at in range(WINDOW_WORDS):
        covered[at:at + len(again)] |= again
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of a UTF-8 text: words, characters in words, symbols, repeated lines, repeated words."""
    words = text.split()
    chars = b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    continuation = int(np.count_nonzero(np.frombuffer(chars, np.uint8) & 0xC0 == 0x80))
    return (len(words), len(chars) - continuation, len(chars) - len(chars.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def passage_hashes(text: bytes) -> tuple[int, int]:
    """Least and greatest hash of all passages of a UTF-8 text, as signed 64-bit numbers; 0 for an empty one."""
    if not text:
        return 0, 0
    powers = np.full(len(text), _BASE, np.uint64).cumprod(dtype=np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), (np.frombuffer(text, np.uint8) * powers).cumsum(dtype=np.uint64)))
    size = min(_PASSAGE, len(text))
    # Multiplied up to the last power, a passage has the same hash wherever it stands.
    inverse = np.full(len(text) - size + 1, pow(_BASE, -1, 1 << 64), np.uint64).cumprod(dtype=np.uint64)
    hashes = (sums[size:] - sums[:-size]) * inverse
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(_FACTOR)
    signed = hashes.view(np.int64)
    return int(signed.min()), int(signed.max())


def _least_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``least``, ``greatest``, ``digest`` and ``text`` of the texts that come before all seen so far with the same least hash."""
    best: dict[int, tuple[int, bytes]] = {}
    for batch in batches:
        rows, places = [], []
        for place, text in enumerate(utf8(batch.column(0))):
            if text:
                least, greatest = passage_hashes(text)
                rank = greatest, hashlib.blake2b(text, digest_size=8).digest()
                if least not in best or rank < best[least]:
                    best[least] = rank
                    rows.append((least, *rank))
                    places.append(place)
        columns = list(zip(*rows, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()),
             batch.column(0).take(pa.array(places, pa.int64()))], names=["least", "greatest", "digest", "text"])


def _first_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first text of each run of equal ``least``."""
    last = None
    for batch in batches:
        keys = batch.column(0).to_pylist()
        first = [key != before for key, before in zip(keys, [last, *keys], strict=False)]
        last = keys[-1] if keys else last
        yield batch.select(["text"]).filter(pa.array(first, pa.bool_()))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.int32), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []
    n_waiting = 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, n = np.unique(np.concatenate(waiting), return_counts=True)
        waiting.clear()
        return char_model.summed(np.concatenate((keys, found)), np.concatenate((counts, n)))

    for batch in batches:
        for text in batch.column(0).to_pylist():
            if text:
                waiting.append(char_model.ngrams(text))
                n_waiting += len(text)
                if n_waiting >= _CHARS_AT_ONCE:
                    keys, counts = merged()
                    n_waiting = 0
    if waiting:
        keys, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["gram", "n"])


def fit_model(docs: DataFrame, text: str = "text") -> char_model.CharModel | None:
    """Language model of all different texts; None if they have no characters.

    Each task sends on few copies of a text, so a large group of them doesn't fill the task that it goes to.  The n-grams are
    counted on the executors.  What reaches the driver is at most 2^24 of them.
    """
    copies = docs.select(F.col(text)).mapInArrow(_least_copies, "least long, greatest long, digest binary, text string")
    ordered = copies.repartition("least").sortWithinPartitions("least", "greatest", "digest")
    counted = ordered.mapInArrow(lambda batches: _count_ngrams(_first_texts(batches)), "gram int, n long")
    table = counted.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    grams, counts = (table.column(c).to_numpy() for c in ("gram", "n"))
    return char_model.fit(*char_model.summed(grams, counts))


def measured(docs: DataFrame, model: char_model.CharModel | None, text: str = "text") -> Column:
    """Column with the ``COUNTS``, ``n_chars``, ``passage_hashes`` and ``log_perplexity`` (a character's; null without text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = ", ".join(f"{c}: long" for c in (*COUNTS, "n_chars", *HASHES))

    @arrow_udf(f"struct<{fields}, log_perplexity: double>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for raw, chars in zip(utf8(texts), texts.to_pylist(), strict=True):
            known = shared.value is not None and chars
            rows.append((*text_counts(raw or b""), len(chars or ""), *passage_hashes(raw or b""),
                         -float(shared.value.log_p(char_model.ngrams(chars)).mean()) if known else None))
        columns = list(zip(*rows, strict=True)) or [()] * (len(COUNTS) + len(HASHES) + 2)
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.float64())],
            names=[*COUNTS, "n_chars", *HASHES, "log_perplexity"])

    return measure.asNondeterministic()(F.col(text))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _different(scores: DataFrame) -> DataFrame:
    """One row for each set of a language's texts that share their least or, of those left, their greatest passage hash."""
    for key, others in (("least", ["greatest", "n_chars", "log_perplexity"]), ("greatest", ["n_chars", "log_perplexity"])):
        scores = scores.groupBy("lang_key", key).agg(F.min(F.struct(*others)).alias("first")).select("lang_key", "first.*")
    return scores


def perplexity_bands(scores: DataFrame) -> DataFrame:
    """For each ``lang_key`` of ``scores`` the ``middle`` and ``chance`` of its log perplexities.

    ``scores`` has one row for each different text of a language.  What chance is usual is the median over languages, which count
    by the square root of their texts, so that neither one crowded language nor many tiny ones decide it.
    The percentiles are taken from histograms with fine steps, which are small however many documents there are.
    """
    def percentiles(values: DataFrame, step: float, at: list[float]) -> DataFrame:
        steps = values.groupBy("lang_key", F.round(F.col("value") / step).alias("step")).count()
        return steps.groupBy("lang_key").agg((F.percentile("step", at, F.col("count"))).alias("found")).select(
            "lang_key", *((F.col("found")[i] * step).alias(f"p{i}") for i in range(len(at))))

    middle = percentiles(scores.select("lang_key", F.col("log_perplexity").alias("value")), 1e-4, [0.5])
    apart = (scores.join(middle, "lang_key")
             .select("lang_key", ((F.col("log_perplexity") - F.col("p0")) * F.sqrt("n_chars")).alias("value")))
    spread = percentiles(apart, 1e-2, [0.25, 0.75])
    sizes = scores.groupBy("lang_key").count()
    bands = cut_lineage(middle.join(spread.withColumnRenamed("p0", "low"), "lang_key").join(sizes, "lang_key").select(
        "lang_key", F.col("p0").alias("middle"), ((F.col("p1") - F.col("low")) / _QUARTILE_RANGE).alias("chance"), "count"))
    usual = bands.where("chance > 0").agg(F.percentile("chance", 0.5, F.ceil(F.sqrt("count"))).alias("usual"))
    return bands.crossJoin(F.broadcast(usual)).select(
        "lang_key", "middle", F.greatest("chance", F.col("usual") * MIN_CHANCE_SHARE).alias("chance"))


def with_verdict(docs: DataFrame, columns: list[str], text: str = "text", lang: str = "lang") -> DataFrame:
    """``columns`` of ``docs`` as ``doc``, with ``measure``, ``base_failed``, ``lower``, ``upper`` and ``kept``.

    ``measure`` is the struct of ``measured``; ``lower`` and ``upper`` bound the log perplexity of a text of that language
    and length.  Texts that fail the simple rules are not kept and don't shape the bands.  Null and empty texts have no
    words, so they fail, and no bounds.  Documents without a language have a band of their own.
    """
    model = fit_model(docs, text)
    rows = docs.select(F.struct(*columns).alias("doc"), text_key(F.col(lang)).alias("lang_key"), measured(docs, model, text).alias("measure"))
    if text in columns:  # measuring a text again costs less than storing it
        slim = cut_lineage(rows.select("lang_key", "measure.*"))
    else:
        rows = cut_lineage(rows)
        slim = rows.select("lang_key", "measure.*")
    passed = slim.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    bands = perplexity_bands(_different(passed))
    margin = F.try_divide(F.col("chance") * BAND_DEVIATIONS, F.sqrt("measure.n_chars")) + BAND_SLACK
    failed = base_failed(F.col("measure.n_words"), F.col("measure.n_repeat_words"))
    return (rows.join(bands, "lang_key", "left")
            .select("doc", "measure", failed.alias("base_failed"), (F.col("middle") - margin).alias("lower"),
                    (F.col("middle") + margin).alias("upper"))
            .withColumn("kept", ~F.col("base_failed")
                        & F.coalesce(F.col("measure.log_perplexity").between(F.col("lower"), F.col("upper")), F.lit(False))))


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass all rules, with their columns as they are."""
    return with_verdict(docs, docs.columns, text, lang).where("kept").select("doc.*")
