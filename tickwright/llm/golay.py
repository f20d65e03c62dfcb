"""Keys from the binary Golay code [23, 12] that nearby bit strings share.

Every 23-bit string lies within 3 bits of exactly one codeword.  A string's keys are the numbers of
that codeword and, when it is 3 bits away, of the five further codewords 4 bits away.  Two strings that
differ in at most ``TOLERANCE`` bits always have a key in common.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
TOLERANCE = 2
MAX_KEYS = 6
_CHECK_BITS = 11
# Generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, _CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - _CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each single bit; for each remainder the error patterns of up to 4 bits to try."""
    of_bit = np.array([_remainder(1 << b) for b in range(LENGTH)], np.int64)
    patterns: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            remainder = int(np.bitwise_xor.reduce(of_bit[list(bits)])) if bits else 0
            patterns[remainder].append(sum(1 << b for b in bits))
    table = np.full((1 << _CHECK_BITS, MAX_KEYS), -1, np.int64)
    for remainder, found in enumerate(patterns):
        table[remainder, :len(found)] = found
    return of_bit, table


def keys(words: np.ndarray) -> np.ndarray:
    """For each string its codeword numbers (12 bits), one row of ``MAX_KEYS`` each, unused places -1."""
    of_bit, table = _tables()
    words = words.astype(np.int64)
    remainder = np.zeros(len(words), np.int64)
    for bit in range(LENGTH):
        remainder ^= np.where(words >> bit & 1, of_bit[bit], 0)
    errors = table[remainder]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> _CHECK_BITS, -1)
