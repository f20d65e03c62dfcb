"""Language identification that allows for texts in several languages.

Each language has a model of letter trigrams, counted by Spark over labelled documents.  A text is taken as a
mixture: expectation-maximisation finds the share of each language that makes its trigrams most likely.  A further
language enters the set only if it raises the likelihood by more than a penalty, so one stray word doesn't make a text
bilingual.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Trigrams are hashed to this many bits: a language's model takes 256 kB.
HASH_BITS = 16
SMOOTHING = 0.5
# Log likelihood that a further language must add, in units of the log of the text's length.
PENALTY = 2.0
STEPS = 60
UNKNOWN = "und"
_BLANK = 32
_CHARS_AT_ONCE = 1 << 20


def _lower_letters(points: Iterable[int]) -> np.ndarray:
    """Lower-case letter for each code point; a blank for all that aren't letters."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else _BLANK for c in map(chr, points)], np.uint32)


@cache
def _letters() -> np.ndarray:
    return _lower_letters(range(1 << 16))


def trigrams(text: str | None) -> np.ndarray:
    """Hashes of a text's letter trigrams, with one blank between words; none for a text without letters."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[points & 0xFFFF]
    rare = points >= 1 << 16
    if rare.any():
        distinct, places = np.unique(points[rare], return_inverse=True)
        letters[rare] = _lower_letters(distinct.tolist())[places]
    letters = np.concatenate(([_BLANK], letters, [_BLANK])).astype(np.uint32)
    letters = letters[np.concatenate(([True], (letters[1:] != _BLANK) | (letters[:-1] != _BLANK)))]
    if len(letters) < 3:
        return np.zeros(0, np.uint32)
    mixed = (letters[:-2] * np.uint32(31) + letters[1:-1]) * np.uint32(1009) + letters[2:]
    return (mixed * np.uint32(2654435769)) >> np.uint32(32 - HASH_BITS)


@dataclass
class LanguageModel:
    """Languages by name, and the probability of each trigram hash (rows) in each language (columns)."""

    names: list[str]
    table: np.ndarray

    def shares(self, grams: np.ndarray) -> list[tuple[str, float]]:
        """The languages of a text with their shares, largest first."""
        distinct, counts = np.unique(grams, return_counts=True)
        p = self.table[distinct]

        def fitted(chosen: np.ndarray) -> tuple[np.ndarray, float]:
            own = p[:, chosen]
            share = np.full(len(chosen), 1 / len(chosen))
            for _ in range(STEPS if len(chosen) > 1 else 0):
                new = share * ((counts / (own @ share)) @ own) / len(grams)
                done = np.abs(new - share).max() < 1e-3
                share = new
                if done:
                    break
            return share, float(counts @ np.log(own @ share))

        share, _ = fitted(np.arange(len(self.names)))
        order = np.argsort(-share, kind="stable")
        best, likelihood = fitted(order[:1])
        for size in range(2, len(order) + 1):
            more, now = fitted(order[:size])
            if now - likelihood <= PENALTY * np.log(len(grams) + 1):
                break
            best, likelihood = more, now
        found = [(self.names[k], float(min(1.0, s))) for k, s in zip(order, best, strict=False)]
        return sorted(found, key=lambda x: (-x[1], x[0]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            table = counts.setdefault(lang, np.zeros(1 << HASH_BITS, np.int64))
            for at in range(0, len(text), _CHARS_AT_ONCE):
                table += np.bincount(trigrams(text[at:at + _CHARS_AT_ONCE]), minlength=1 << HASH_BITS)
    for lang, table in counts.items():
        grams = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int32)),
                                          pa.array(table[grams])], names=["lang", "gram", "n"])


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Models of all languages that ``labelled`` names; rows without text or language don't count.  None without any."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counted = rows.mapInArrow(_count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not counted.num_rows:
        return None
    langs = counted.column("lang").to_pylist()
    names = sorted(set(langs))
    place = {name: k for k, name in enumerate(names)}
    table = np.full((1 << HASH_BITS, len(names)), SMOOTHING)
    table[counted.column("gram").to_numpy(), [place[x] for x in langs]] += counted.column("n").to_numpy()
    return LanguageModel(names, table / table.sum(0))


def languages(text: Column, model: LanguageModel | None, docs: DataFrame) -> Column:
    """Array of ``(lang, share)``, largest share first; empty for texts without letters or without a model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("array<struct<lang: string, share: double>>")
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for one in texts.to_pylist():
            grams = trigrams(one)
            shares = shared.value.shares(grams) if shared.value and len(grams) else []
            rows.append([{"lang": name, "share": share} for name, share in shares])
        return pa.array(rows, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    return found(text)
