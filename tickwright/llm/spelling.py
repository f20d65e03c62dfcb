"""Group the spelling variants of a corpus's words with variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Every word is cut into grams, one
from each letter on: a gram starts with two letters and grows while it is frequent in the vocabulary, up to
``LONGEST_GRAM``.

An edit only affects the grams that reach over its place.  For each place, the affected grams are bounded by the last gram
that ends before it and the first that starts after it, and near words have all grams outside these bounds in common.  So the
lists of these grams are merged by joining words on what lies before and after the bounds at once.  Words that meet there differ
in a few letters at most and are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import cut_lineage, utf8

LETTERS = "[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
# A near word is taken as the right spelling if it is so many times as frequent.
RATIO = 10
# A gram is frequent if it starts at more than this part of all letters, so there are fewer frequent ones of each length.
FREQUENT_GRAMS = 50_000
LONGEST_GRAM = 4
_END = "$"
# Words of more letters are joined on their halves, as so many places of an edit would give too many parts.
_SHORT = 64
_WORDS_AT_ONCE = 1 << 18


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n``, the number of times it occurs, for all words of at least ``min_letters``; only A-Z is lower-cased."""
    words = re.compile(f"{LETTERS}{{{min_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for value in utf8(batch.column(0)):
                counts.update(m[0] for m in words.finditer((value or b"").lower().decode()))
                if len(counts) > _WORDS_AT_ONCE:
                    yield _counts(counts)
                    counts.clear()
        yield _counts(counts)

    return docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])


def frequent_grams(words: DataFrame) -> set[str]:
    """The frequent grams of the vocabulary that a longer one may go on from; a word's end counts as a letter."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                ended = word + _END
                counts.update(ended[p:q] for p in range(len(word)) for q in range(p + 2, min(p + LONGEST_GRAM, len(ended) + 1)))
                if len(counts) > _WORDS_AT_ONCE:
                    yield _counts(counts)
                    counts.clear()
        yield _counts(counts)

    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    found = words.select("word").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"] for r in found.where(F.col("n") > max(1, letters / FREQUENT_GRAMS)).toLocalIterator()}


def unaffected_parts(word: str, frequent: set[str]) -> set[str]:
    """For each place of an edit, what it leaves alone of a word; a near word has at least one of these, too."""
    size = len(word)
    parts = _halves(word) if size >= _SHORT else set()
    if size > _SHORT:
        return parts
    ended, ends = word + _END, set()
    for start in range(size - 1):
        end = start + 2
        while end - start < LONGEST_GRAM and end <= size and ended[start:end] in frequent:
            end += 1
        ends.add(end)
    before = 0
    for place in range(size + 1):
        if place in ends:
            before = place
        # The edit comes in front of the letter at this place, or changes that letter.
        parts.update(f"{word[:before]} {word[after:]}" for after in (place, place + 1)[:size - place + 1])
    return parts


def _halves(word: str) -> set[str]:
    """A beginning and an ending that don't overlap, so that an edit leaves one alone; of equal length in all near words."""
    # Near words are up to one letter longer, so each word also takes the lengths that the next longer ones have.
    lengths = {1 << ((len(word) + more - 1) // 2).bit_length() - 1 for more in (0, 1)}
    return {part for n in lengths for part in (f"<{word[:n]}", f">{word[-n:]}")}


def near_words(words: DataFrame) -> DataFrame:
    """Each word (``word``, ``n``) that has near words, with their number ``n_near`` and the most frequent, ``near`` and ``near_n``.

    Among equally frequent ones, the first in code-point order is taken.
    """
    frequent = frequent_grams(words)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [unaffected_parts(word, frequent) for word in batch.column(0).to_pylist()]
            places = pa.array([i for i, some in enumerate(found) for _ in some], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([p for some in found for p in some], pa.string()), *(c.take(places) for c in batch.columns)],
                                             names=["part", "word", "n"])

    keyed = (words.select("word", "n").mapInArrow(parts, "part string, word string, n long")
             .select(F.xxhash64("part").alias("part"), "word", "n"))
    other = keyed.select("part", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = keyed.join(other, "part").where(
        (F.abs(F.char_length("word") - F.char_length("near")) <= 1) & (F.levenshtein("word", "near", 1) == 1))
    # A word can't have more near words than letters and places for them, so the sets stay small.
    best = F.array_min("others")
    return (pairs.groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("order"), "near")).alias("others"))
            .select("word", F.size("others").cast("long").alias("n_near"), best["near"].alias("near"), (-best["order"]).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; the part of a chain that is known doubles each time."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """Every word of the corpus with its more usual form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words have at least ``min_letters`` letters and occur at least ``min_count`` times.  The form is the most frequent near word,
    if it is at least ``ratio`` times as frequent, else null.  The root is where the forms lead in the end, the word itself
    without one.  Null and empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than the word")
    words = cut_lineage(word_counts(docs, text, min_letters).where(F.col("n") >= min_count))
    usual = F.col("near_n") >= ratio * F.col("n")
    found = cut_lineage(words.join(near_words(words), "word", "left").select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n")))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
