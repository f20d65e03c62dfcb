"""Character n-gram language model with modified Kneser-Ney smoothing, held in sorted arrays.

Characters fall into 64 classes: ASCII letters stand for themselves, and all others share a class with others of
their kind.  A 4-gram of classes is a 24-bit number, so the model has at most 2^24 entries however large
the corpus is, and can be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

ORDER = 4
CLASS_BITS = 6
CLASSES = 1 << CLASS_BITS
_BREAK = 53


@cache
def _class_table() -> np.ndarray:
    """Class of each code point below 2^16: 26 small and 26 capital letters, blank, line break, digit,
    sentence mark, other sign, and seven classes for characters outside ASCII."""
    table = 57 + (np.arange(1 << 16) % 7).astype(np.uint8)
    table[:128] = 56
    table[ord("a"):ord("z") + 1] = np.arange(26)
    table[ord("A"):ord("Z") + 1] = np.arange(26, 52)
    table[[*b" \t\r\v\f"]] = 52
    table[ord("\n")] = _BREAK
    table[ord("0"):ord("9") + 1] = 54
    table[[*b".,;:!?'\"()-"]] = 55
    return table


def ngrams(text: str) -> np.ndarray:
    """The 4-grams of a text's character classes, one ending at each character; the text starts after line breaks."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.full(len(points) + ORDER - 1, _BREAK, np.int32)
    classes[ORDER - 1:] = _class_table()[points & 0xFFFF]
    grams = classes[ORDER - 1:].copy()
    for back in range(1, ORDER):
        grams |= classes[ORDER - 1 - back:len(classes) - back] << CLASS_BITS * back
    return grams


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    places = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return places, table[places] == keys


@dataclass
class Level:
    """One order of the model: log probability by n-gram, and log of the weight left for the next lower order by context."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


@dataclass
class CharModel:
    levels: list[Level]

    def log_p(self, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of the last class of each 4-gram given the ones before."""
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            level, keys = self.levels[order - 1], grams[left] & (1 << CLASS_BITS * order) - 1
            places, there = _found(level.grams, keys)
            out[left[there]] += level.log_p[places[there]]
            left, keys = left[~there], keys[~there]
            if not len(left):
                return out
            places, there = _found(level.contexts, keys >> CLASS_BITS)
            out[left[there]] += level.log_rest[places[there]]
        out[left] -= np.log(CLASSES)
        return out


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discount for counts of 0, 1, 2 and 3 or more, from how many n-grams occur once to four times."""
    n1, n2, n3, n4 = (max(1, int((counts == k).sum())) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *(np.clip(k - (k + 1) * y * b / a, 0.1, k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))])


def fit(grams: np.ndarray, counts: np.ndarray) -> CharModel | None:
    """Model from sorted distinct 4-grams and their counts; None if there are none.

    Orders below the highest count in how many different contexts an n-gram occurs instead of how often.
    """
    if not len(grams):
        return None
    tables = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):
        shorter = tables[-1][0] & (1 << CLASS_BITS * order) - 1
        tables.append(summed(shorter, np.ones(len(shorter), np.int64)))
    levels: list[Level] = []
    for keys, n in reversed(tables):
        off = _discounts(n)[np.minimum(n, 3)]
        contexts, places = np.unique(keys >> CLASS_BITS, return_inverse=True)
        totals = np.bincount(places, n)
        rest = np.bincount(places, off) / totals
        if levels:
            shorter = keys & (1 << CLASS_BITS * len(levels)) - 1
            lower = np.exp(levels[-1].log_p[_found(levels[-1].grams, shorter)[0]])
        else:
            lower = 1 / CLASSES
        p = (n - off) / totals[places] + rest[places] * lower
        levels.append(Level(keys, np.log(p).astype(np.float32), contexts, np.log(rest).astype(np.float32)))
    return CharModel(levels)
