"""Find benchmark items in training documents, also where the copy was edited.

Exact search misses changed copies and aligning everything with everything is far too much, so two steps find the pairs:

* Seeds: rare n-grams of three words, with and without a gap, so that some are left in a copy of which every third word was
  changed.  Every stretch of an item gives the rarer half of those it has, so no single edit removes them all.  Passages and items
  are joined on them; each task holds the items' side.  Where enough meet at about the same offset, the passage is looked at.
* Alignment: there, the item is aligned with the words around it by Smith-Waterman, which allows
  for changed, added and missing words.  The score as a share of the best possible one is the similarity.

Items of one or two words have no such n-gram and are found where a text has them literally.

The items are the query set.  They are taken in blocks of bounded size, each sent to all tasks, and every document is searched
for every block.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tickwright.llm.text import free_name

# Shorter items have no seeds, and a text that has them literally may do so by chance.
MIN_WORDS = 3
# Places of a seed's three words.
PATTERNS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
# The rarer half of the n-grams that start in a stretch of so many words are its seeds.
STRETCH_WORDS = 6
# A passage needs one of an item's seeds for so many of its words, and one at least.
WORDS_PER_HIT = 8
# Long texts are searched by pieces of so many words, which bounds the memory that their n-grams take.
_WORDS_AT_ONCE = 1 << 14
MIN_SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
# Words of benchmark text that are sent to the tasks at once: about 100 MB there.
BLOCK_WORDS = 1_000_000
# Thai and Lao, Burmese, Khmer, Japanese and Chinese are written without blanks: each character counts as a word.
_UNSPACED = "\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\U00020000-\U0003FFFF"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")

TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
RESULT = "item_id long, similarity double, score int, start_word int, end_word int"


def words(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits, so that punctuation and case don't matter; single characters without blanks."""
    return _WORD.findall((text or "").lower())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two sequences of word numbers, and where it ends in the passage."""
    steps = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item.tolist():
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - steps) + steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


@dataclass
class Items:
    """A block of benchmark items with their words as numbers, and their different seeds, sorted.

    ``items`` and ``offsets`` say where the seeds occur, those of seed k from ``first[k]`` on.  ``short`` has the items below
    ``MIN_WORDS`` by length and number of their sequence.
    """

    ids: list[int | None] = field(default_factory=list)
    texts: list[np.ndarray] = field(default_factory=list)
    vocabulary: dict[str, int] = field(default_factory=dict)
    seeds: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    items: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    first: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    longest: int = 0
    short: dict[int, dict[int, list[int]]] = field(default_factory=dict)

    def add(self, item_id: int | None, text: list[str]) -> None:
        self.ids.append(item_id)
        self.texts.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in text], np.int64))

    def grams(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of a text's n-grams of known words, of all ``PATTERNS``, and where they start."""
        keys, starts = [], []
        for kind, (_, second, third) in enumerate(PATTERNS):
            n = max(0, len(numbers) - third)
            a, b, c = numbers[:n], numbers[second:second + n], numbers[third:third + n]
            at = np.flatnonzero((a >= 0) & (b >= 0) & (c >= 0))
            keys.append(((a[at] * len(self.vocabulary) + b[at]) * len(self.vocabulary) + c[at]) * len(PATTERNS) + kind)
            starts.append(at)
        return np.concatenate(keys), np.concatenate(starts)

    def index(self) -> None:
        """Choose the seeds: n-grams that are no commoner among the items than the median of their stretch of the item."""
        found = [self.grams(text) for text in self.texts]
        keys, offsets = np.concatenate([k for k, _ in found]), np.concatenate([at for _, at in found])
        items = np.repeat(np.arange(len(found)), [len(at) for _, at in found])
        self.sizes = np.array([len(text) for text in self.texts])
        self.longest = int(self.sizes.max())
        if len(keys):
            _, same, counts = np.unique(keys, return_inverse=True, return_counts=True)
            stretches = np.unique(items * (self.longest + 1) + offsets // STRETCH_WORDS, return_inverse=True)[1]
            common, n = counts[same], np.bincount(stretches)
            median = common[np.lexsort((common, stretches))][n.cumsum() - n + n // 2]
            rare = common <= median[stretches]
            keys, offsets, items = keys[rare], offsets[rare], items[rare]
        order = np.argsort(keys, kind="stable")
        self.seeds, first = np.unique(keys[order], return_index=True)
        self.first, self.offsets, self.items = np.append(first, len(keys)), offsets[order], items[order]
        for item, text in enumerate(self.texts):
            if 0 < len(text) < MIN_WORDS:
                self.short.setdefault(len(text), {}).setdefault(self.sequence(text, len(text)).item(), []).append(item)

    def starts(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items with enough seeds close together, and where in the text each of these seeds would have its item start."""
        keys, at = self.grams(numbers)
        if not len(self.seeds) or not len(keys):
            return keys[:0], at[:0]
        known = np.minimum(np.searchsorted(self.seeds, keys), len(self.seeds) - 1)
        there = self.seeds[known] == keys
        known, at = known[there], at[there]
        first = self.first[known]
        n = self.first[known + 1] - first
        places = np.arange(n.sum()) + np.repeat(first - n.cumsum() + n, n)
        items, starts = self.items[places], np.repeat(at, n) - self.offsets[places]
        # Items lie so far apart on one line that no window reaches from one to the next.
        line = items * (len(numbers) + 3 * self.longest) + starts
        order = np.argsort(line)
        line, items, starts = line[order], items[order], starts[order]
        size = self.sizes[items]
        ends = np.searchsorted(line, line + size // 2, "right")
        enough = ends - np.arange(len(line)) >= np.maximum(1, size // WORDS_PER_HIT)
        change = np.bincount(np.flatnonzero(enough), minlength=len(line) + 1) - np.bincount(ends[enough], minlength=len(line) + 1)
        within = change.cumsum()[:-1] > 0
        return items[within], starts[within]

    def sequence(self, numbers: np.ndarray, size: int) -> np.ndarray:
        """Numbers of a text's sequences of one or two words; negative where a word is unknown."""
        if size == 1:
            return numbers
        a, b = numbers[:-1], numbers[1:]
        return np.where((a >= 0) & (b >= 0), a * len(self.vocabulary) + b, -1)

    def short_matches(self, numbers: np.ndarray) -> Iterator[tuple]:
        """``RESULT`` of each item of one or two words that the text has literally, at its first place."""
        for size, sought in self.short.items():
            keys, places = np.unique(self.sequence(numbers, size), return_index=True)
            for key, at in zip(keys.tolist(), places.tolist(), strict=True):
                for item in sought.get(key, ()):
                    yield self.ids[item], 1.0, MATCH * size, at, at + size

    def matches(self, text: str | None, min_similarity: float) -> Iterator[tuple]:
        """``RESULT`` of each item that the text has, at its best place."""
        known = self.vocabulary.get
        numbers = np.array([known(w, -1) for w in words(text)], np.int64)  # -1: no item has the word
        yield from self.short_matches(numbers)
        found = defaultdict(set)
        overlap = 2 * self.longest
        for at in range(0, len(numbers), _WORDS_AT_ONCE):
            for item, start in zip(*(x.tolist() for x in self.starts(numbers[at:at + _WORDS_AT_ONCE + overlap])), strict=True):
                found[item].add(at + start)
        for item, starts in found.items():
            sought = self.texts[item]
            spans: list[list[int]] = []
            for start in sorted(starts):
                low, high = max(0, start - len(sought) // 2), start + len(sought) + len(sought) // 2
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = high
                else:
                    spans.append([low, high])
            # No alignment matches more words than the item shares with the passage.
            spans = [(low, high) for low, high in spans if np.isin(sought, numbers[low:high]).sum() >= min_similarity * len(sought)]
            if not spans:
                continue
            score, end, low = max((*align(sought, numbers[low:high]), low) for low, high in spans)
            similarity = score / (MATCH * len(sought))
            if similarity >= min_similarity:
                # Aligned backwards from its end, the copy ends where it starts.
                length = align(sought[::-1], numbers[low:low + end][::-1])[1]
                yield self.ids[item], similarity, score, low + end - length, low + end


def _blocks(items: DataFrame, item_id: str, text: str, min_words: int = 1) -> Iterator[Items]:
    """The items of at least ``min_words`` words in blocks of about ``BLOCK_WORDS`` words."""
    block, size = Items(), 0
    for row in items.select(item_id, text).toLocalIterator():
        found = words(row[1])
        if len(found) >= min_words:
            block.add(row[0], found)
            size += len(found)
        if size >= BLOCK_WORDS:
            block.index()
            yield block
            block, size = Items(), 0
    if size:
        block.index()
        yield block


def benchmark_matches(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text",
                      min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Rows of ``doc_id`` and ``RESULT`` for every benchmark item that a document holds, whole or edited.

    ``similarity`` is the alignment's score over that of an exact copy; ``start_word`` and ``end_word`` (exclusive) count
    the document's ``words``.  An item that a document holds several times gives one row, of its best
    place.  Items of one or two words match literally only.  Null texts and texts without words match nothing.  Repeated rows
    match again.
    """
    fields = [f.split() for f in RESULT.split(", ")]
    spark, found = docs.sparkSession, []
    id_type = docs.schema[doc_id].dataType.simpleString()
    for block in _blocks(items, item_id, item_text):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, places = [], []
                for place, one in enumerate(batch.column(1).to_pylist()):
                    matched = list(shared.value.matches(one, min_similarity))
                    rows.extend(matched)
                    places.extend([place] * len(matched))
                columns = list(zip(*rows, strict=True)) or [()] * len(fields)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(places, pa.int64())),
                     *(pa.array(c, TYPES[kind]) for c, (_, kind) in zip(columns, fields, strict=True))],
                    names=["doc_id", *(name for name, _ in fields)])

        found.append(docs.select(F.col(doc_id), F.col(text)).mapInArrow(search, f"doc_id {id_type}, {RESULT}"))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], f"doc_id {id_type}, {RESULT}")


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", min_similarity: float = MIN_SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of at least ``min_words`` words, with their columns as they are.

    Shorter items, such as a name, also stand in documents that have nothing to do with the benchmark.
    """
    number = free_name(docs, "_has_item")
    kept = docs
    for block in _blocks(items, item_id, item_text, min_words):
        kept = kept.withColumn(number, _has_item(block, docs, min_similarity)(F.col(text))).where(~F.col(number)).drop(number)
    return kept


def _has_item(block: Items, docs: DataFrame, min_similarity: float):
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @arrow_udf("boolean")
    def has_item(texts: pa.Array) -> pa.Array:
        return pa.array([next(shared.value.matches(t, min_similarity), None) is not None for t in texts.to_pylist()], pa.bool_())

    return has_item
