"""Word bigram language model with deleted interpolation, counted and applied without a shared vocabulary.

The probability of a word after another mixes three estimates: how often the pair occurred among the uses of the first
word, how often the second word occurred at all, and an equal share for every word.  The weights depend on how often the first
word occurred (in powers of two).  Expectation-maximisation finds them on training documents, each of which is judged by the
counts of all others: its own are deleted.

Neither the words nor the pairs of a large corpus fit into one task, so documents are packed into chunks of bounded size.  A
chunk asks for each distinct word and pair once.  The questions are split by ranges of their hash, each range adds up its
counts from all chunks and answers them, and the answers return to the chunks.  So a word that is in every document costs
each range no more than one number for each chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import cut_lineage, sorted_groups, utf8

# Words of a chunk, and distinct words and pairs of a hash range: each takes some 100 MB in a task.
CHUNK_WORDS = 1 << 20
RANGE_KEYS = 1 << 21
# One training document in so many teaches the weights.
TUNING_SHARE = 8
# Estimates enter the expectation-maximisation in steps of 2^(1/4).
STEPS_PER_DOUBLING = 4
ROUNDS = 200
_ABSENT = -(1 << 20)
_TEXT = pa.binary()


def tokens(text: bytes) -> np.ndarray:
    """Hashes of a text's words in lower case (A-Z only) and of the end that follows them; all are even."""
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.concatenate((hashes << np.uint64(1), END))


# No word is empty, so the hash of the empty text can stand for the end.
END = np.array([xxhash.xxh64_intdigest(b"") << 1 & (1 << 64) - 1], np.uint64)


def pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of each word with the one before; all are odd.  Before the first word stands an end."""
    before = np.concatenate((END, words[:-1]))
    mixed = (before ^ before >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + words
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> np.uint64(31) | np.uint64(1)


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then the second ones, and so on, which lets small ones shrink."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


@dataclass
class Chunk:
    """Some documents: their words in a row, the distinct words and pairs, and which each position has."""

    words: np.ndarray
    starts: np.ndarray
    training: np.ndarray

    @classmethod
    def unpack(cls, texts: bytes, size: int, ends: bytes, training: bytes) -> Chunk:
        raw, ends = pa.decompress(texts, size, "zstd", asbytes=True) if size else b"", np.frombuffer(ends, np.int64)
        found = [tokens(raw[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        sizes = np.array([len(x) for x in found])
        return cls(np.concatenate(found), np.cumsum(sizes) - sizes, np.repeat(np.frombuffer(training, bool), sizes))

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct words and pairs, and the place there of each position's word and pair."""
        both = [pairs(words) for words in np.split(self.words, self.starts[1:])]
        keys, places = np.unique(np.concatenate((self.words, *both)), return_inverse=True)
        return keys, places[:len(self.words)], places[len(self.words):]

    def documents(self) -> np.ndarray:
        """For each position the number of its document in the chunk."""
        return np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.words))))

    def contexts(self, word_places: np.ndarray) -> np.ndarray:
        """For each position the place of the word before; before a document's first word stands its end."""
        before = np.roll(word_places, 1)
        before[self.starts] = word_places[-1]
        return before


PACKED = "chunk long, tuning boolean, n_tokens long, n_training long, texts binary, size long, ends binary, training binary"


def _pack(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Chunks of documents given as id, text, whether they are for training, and whether for tuning."""
    number = TaskContext.get().partitionId() << 32
    open_chunks: dict[bool, list[tuple]] = {True: [], False: []}
    sizes = {True: 0, False: 0}

    def closed(tuning: bool) -> pa.RecordBatch:
        nonlocal number
        number += 1
        rows, sizes[tuning] = open_chunks[tuning], 0
        open_chunks[tuning] = []
        raw, training = b"".join(r[1] for r in rows), np.array([r[2] for r in rows], bool)
        counts = np.array([r[3] for r in rows])
        ends = np.cumsum([len(r[1]) for r in rows]).astype(np.int64)
        values = [number, tuning, int(counts.sum()), int(counts[training].sum()),
                  pa.compress(raw, "zstd", asbytes=True) if raw else b"", len(raw), ends.tobytes(), training.tobytes()]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), _TEXT, pa.int64(), _TEXT, _TEXT]
        return pa.RecordBatch.from_arrays(
            [*(pa.array([v], k) for v, k in zip(values, kinds, strict=True)), pa.array([[r[0] for r in rows]], pa.list_(id_type))],
            names=[*(f.split()[0] for f in PACKED.split(", ")), "ids"])

    for batch in batches:
        ids, _, training, tuning = (c.to_pylist() for c in batch.columns)
        for one, text, train, tune in zip(ids, utf8(batch.column(1)), training, tuning, strict=True):
            text = text or b""
            n = len(text.split()) + 1
            if open_chunks[tune] and sizes[tune] + n > CHUNK_WORDS:
                yield closed(tune)
            open_chunks[tune].append((one, text, train, n))
            sizes[tune] += n
    for tuning, rows in open_chunks.items():
        if rows:
            yield closed(tuning)


def _unpacked(row: dict) -> Chunk:
    return Chunk.unpack(row["texts"], row["size"], row["ends"], row["training"])


def _ask(batches: Iterator[pa.RecordBatch], n_ranges: int) -> Iterator[pa.RecordBatch]:
    """A chunk's distinct words and pairs with its own training counts, split by hash range."""
    borders = np.array([(k << 64) // n_ranges for k in range(1, n_ranges)], np.uint64)
    for batch in batches:
        for row in batch.to_pylist():
            chunk = _unpacked(row)
            keys, words, both = chunk.keys()
            counts = np.bincount(np.concatenate((words[chunk.training], both[chunk.training])), minlength=len(keys))
            cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
            rows = [(k, row["chunk"], row["tuning"], _planes(np.diff(keys[a:b], prepend=np.uint64(0))), _planes(counts[a:b]))
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            kinds = (pa.int32(), pa.int64(), pa.bool_(), _TEXT, _TEXT)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             names=["range", "chunk", "tuning", "keys", "counts"])


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts over all chunks for each chunk's keys; one row of each range has its number of distinct words."""
    for asked in sorted_groups(batches, "range"):
        yield from _range_answers(asked).to_batches()


def _range_answers(asked: pa.Table) -> pa.Table:
    keys = [np.cumsum(_numbers(k, np.uint64), dtype=np.uint64) for k in asked.column("keys").to_pylist()]
    counts = np.concatenate([_numbers(c, np.int64) for c in asked.column("counts").to_pylist()])
    every, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, counts, len(every)).astype(np.int64)
    answers = np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])
    n_words = int(((every & np.uint64(1) == 0) & (totals > 0)).sum())
    return pa.table({"range": asked.column("range"), "chunk": asked.column("chunk"), "tuning": asked.column("tuning"),
                     "totals": pa.array([_planes(a) for a in answers], _TEXT),
                     "n_words": pa.array([n_words, *[0] * (len(keys) - 1)], pa.int64())})


def _totals(told: pa.Table) -> np.ndarray:
    """A chunk's answers, which come in the order of its keys after the chunk itself."""
    return np.concatenate([_numbers(t, np.int64) for t in told.column("totals").to_pylist()[1:]])


def _bucket(contexts: np.ndarray) -> np.ndarray:
    """Frequency class of a context: 0 if it never occurred, else one more than the whole part of its logarithm to base 2."""
    return np.frexp(contexts.astype(float))[1]


def _ratio(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(len(part)), where=np.asarray(whole) > 0)


def _told(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Each chunk (``range`` -1) followed by its answers."""
    rows = chunks.withColumn("range", F.lit(-1)).unionByName(answers.select("range", "chunk", "tuning", "totals"), allowMissingColumns=True)
    return rows.repartition("chunk").sortWithinPartitions("chunk", "range")


def _tuning_counts(told: pa.Table, n_tokens: int, n_words: int) -> pa.Table:
    """How many words have which estimates, each document judged by the counts of the others.

    ``pair`` and ``word`` are the logarithms, in steps, of the two estimates over an equal share.
    """
    chunk = _unpacked(told.slice(0, 1).to_pylist()[0])
    keys, words, both = chunk.keys()
    totals, contexts, docs = _totals(told), chunk.contexts(words), chunk.documents()

    def others(places: np.ndarray, own_places: np.ndarray) -> np.ndarray:
        own, inverse, counts = np.unique(docs * len(keys) + own_places, return_inverse=True, return_counts=True)
        if places is own_places:
            return totals[places] - counts[inverse]
        wanted = docs * len(keys) + places
        return totals[places] - counts[np.searchsorted(own, wanted)]

    before, alone, together = others(contexts, words), others(words, words), others(both, both)
    rest = n_tokens - np.bincount(docs)[docs]
    steps = [np.where(p > 0, np.round(np.log2(np.where(p > 0, p, 1) * (n_words + 1)) * STEPS_PER_DOUBLING), _ABSENT).astype(np.int64)
             for p in (_ratio(together, before), _ratio(alone, rest))]
    rows, n = np.unique(np.stack([_bucket(before), *steps]), axis=1, return_counts=True)
    return pa.table({"bucket": rows[0], "pair": rows[1], "word": rows[2], "n": n.astype(np.int64)})


def mixture_weights(buckets: np.ndarray, pair: np.ndarray, word: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Weights of the pair, word and equal estimates for each frequency class, by expectation-maximisation.

    A class without counts takes the weights of the class below, the lowest ones those of all counts together.
    """
    estimates = np.stack([np.where(s > _ABSENT, np.exp2(s / STEPS_PER_DOUBLING), 0.0) for s in (pair, word)] + [np.ones(len(n))])

    def fitted(rows: np.ndarray) -> np.ndarray:
        own, counts, weights = estimates[:, rows], n[rows], np.full(3, 1 / 3)
        for _ in range(ROUNDS):
            shares = weights[:, None] * own
            weights = (shares / shares.sum(0) * counts).sum(1) / counts.sum()
        # Words nobody has seen yet keep a chance.
        weights = np.maximum(weights, 1e-6)
        return weights / weights.sum()

    now = fitted(np.ones(len(n), bool)) if len(n) else np.full(3, 1 / 3)
    table = []
    for bucket in range(65):
        rows = buckets == bucket
        now = fitted(rows) if rows.any() else now
        table.append(now)
    return np.array(table)


def _scores(told: pa.Table, n_tokens: int, n_words: int, weights: np.ndarray, id_type: pa.DataType) -> pa.Table:
    row = told.slice(0, 1).to_pylist()[0]
    chunk = _unpacked(row)
    _, words, both = chunk.keys()
    totals = _totals(told)
    before, alone, together = totals[chunk.contexts(words)], totals[words], totals[both]
    own = weights[_bucket(before)]
    # Without an occurrence of the context, the pair's weight goes to the other two.
    own[before == 0, 0] = 0
    if not n_tokens:
        own[:, 1] = 0
    p = (own[:, 0] * _ratio(together, before) + own[:, 1] * alone / max(n_tokens, 1) + own[:, 2] / (n_words + 1)) / own.sum(1)
    base = (alone + 1) / (n_tokens + n_words + 1)
    sums = [np.add.reduceat(x, chunk.starts) for x in (np.ones(len(words), np.int64), (alone > 0).astype(np.int64), np.log10(base), np.log10(p))]
    return pa.table({"doc_id": pa.array(row["ids"], id_type), "training": pa.array(np.frombuffer(row["training"], bool)),
                     **dict(zip(("n_tokens", "n_known", "base_score", "score"), sums, strict=True)),
                     "train_tokens": np.full(len(sums[0]), n_tokens, np.int64)})


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the documents for which ``training`` holds.

    Rows have ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known`` (those that training texts have),
    ``base_score`` (each word by its count alone, one added), ``score`` and ``train_tokens``.  Null and empty texts are just an
    end.  Repeated rows count and are scored again.  Without training texts all words are equally likely.
    """
    id_field = docs.select(doc_id).schema[0].dataType
    id_type = docs.select(doc_id).limit(0).toArrow().schema.field(0).type
    id_name = id_field.simpleString()
    train = F.coalesce(training, F.lit(False))
    tuning = train & (F.pmod(F.xxhash64(F.col(doc_id), F.col(text)), F.lit(TUNING_SHARE)) == 0)
    chunks = cut_lineage(docs.select(F.col(doc_id), F.col(text), train, tuning)
                         .mapInArrow(lambda b: _pack(b, id_type), f"{PACKED}, ids array<{id_name}>"))
    sums = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_training"), F.lit(0))).first()
    n_ranges = 1 + sums[0] // RANGE_KEYS
    asked = chunks.mapInArrow(lambda b: _ask(b, n_ranges), "range int, chunk long, tuning boolean, keys binary, counts binary")
    answers = cut_lineage(asked.repartition("range").sortWithinPartitions("range").mapInArrow(
        _answer, "range int, chunk long, tuning boolean, totals binary, n_words long"))
    n_tokens, n_words = sums[1], answers.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for told in sorted_groups(batches, "chunk"):
            yield from _tuning_counts(told, n_tokens, n_words).to_batches()

    tuned = (_told(chunks.where("tuning"), answers.where("tuning")).mapInArrow(count, "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toArrow())
    weights = mixture_weights(*(tuned.column(c).to_numpy() for c in ("bucket", "pair", "word", "n")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for told in sorted_groups(batches, "chunk"):
            yield from _scores(told, n_tokens, n_words, weights, id_type).to_batches()

    return _told(chunks, answers).mapInArrow(
        score, f"doc_id {id_name}, training boolean, n_tokens long, n_known long, base_score double, score double, train_tokens long")
