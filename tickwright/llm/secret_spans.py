"""Secrets in texts: known forms of credentials, and random strings that a tokenizer can't shorten.

A tokenizer's vocabulary holds what people write, so ordinary words take few tokens for their length, and random
characters take many.  Long strings with few characters per token are reported, except those that are known digests or
identifiers, which look random but give nothing away.  Where words are joined to a random string, as in paths and
assignments, the parts with few characters per token are found and reported alone.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left, bisect_right
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6
# Strings of this form are tried, and reported below so many characters per token.
MIN_RANDOM = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}")
MAX_CHARS_PER_TOKEN = 1.8
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal digits; UUIDs; plain numbers.
HARMLESS = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+)")
# Digests and UUIDs that are parts of a longer string.
IDENTIFIER = re.compile(
    r"(?i:(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|[0-9a-f]{128}|[0-9a-f]{96}|[0-9a-f]{64}|[0-9a-f]{56}|[0-9a-f]{40}|[0-9a-f]{32})(?![0-9a-z]))")
_PART = re.compile(r"[A-Za-z0-9]+")
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer strings are judged by pieces of this length, which keeps the tokenizer's time in proportion.
_PIECE = 256
# A random stretch ends where ordinary words have used up so many characters more than its tokens may have.
_MAX_DROP = 4.0


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def chars_per_token(text: str, encoding: tiktoken.Encoding) -> float:
    pieces = [text[at:at + _PIECE] for at in range(0, len(text), _PIECE)]
    return len(text) / sum(len(encoding.encode_ordinary(piece)) for piece in pieces)


def random_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int]]:
    """Where a string without blanks is random: all of it, or the parts between separators around its random stretches."""
    def is_random(part: str) -> bool:
        return bool(CANDIDATE.fullmatch(part)) and not HARMLESS.fullmatch(part) and chars_per_token(part, encoding) < MAX_CHARS_PER_TOKEN

    if len(text) < MIN_RANDOM or HARMLESS.fullmatch(text):
        return []
    if is_random(text):
        return [(0, len(text))]
    stretches, at, start, first, last, total, best = [], 0, 0, 0, 0, 0.0, 0.0
    for piece in range(0, len(text), _PIECE):
        for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text[piece:piece + _PIECE])):
            at += len(token)
            total += MAX_CHARS_PER_TOKEN - len(token)
            if total > best:
                best, first, last = total, start, at
            elif total <= 0 or total < best - _MAX_DROP:
                stretches.append((first, last))
                total, best, start, first, last = 0.0, 0.0, at, at, at
    stretches.append((first, last))
    parts = [m.span() for m in _PART.finditer(text)]
    starts, ends = [a for a, _ in parts], [b for _, b in parts]
    found: list[tuple[int, int]] = []
    for first, last in stretches:
        # Whole parts, from the one where the stretch starts to the one where it ends.
        a, b = bisect_right(ends, first), bisect_left(starts, last) - 1
        if first < last and a <= b and (not found or starts[a] >= found[-1][1]) and is_random(text[starts[a]:ends[b]]):
            found.append((starts[a], ends[b]))
    return found


def find_secrets(text: str | None, encoding: tiktoken.Encoding) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret by start, then in the order of ``KINDS``; places count characters.

    What lies in a known form is not reported again as a random string.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted([(start, end) for _, start, end in found] + [m.span() for m in IDENTIFIER.finditer(text)])
    at, free = 0, 0
    for m in CANDIDATE.finditer(text):
        free = max(free, m.start())
        while at < len(known) and known[at][0] < m.end():
            found.extend(("random", free + a, free + b) for a, b in random_spans(text[free:known[at][0]], encoding))
            free = max(free, known[at][1])
            at += 1
        found.extend(("random", free + a, free + b) for a, b in random_spans(text[free:m.end()], encoding))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secrets(spark: SparkSession, text: Column, tokenizer_dir: str | None = None) -> Column:
    """Array of ``(kind, start, end)`` of each text; empty for null and empty texts.

    ``tokenizer_dir`` holds the tiktoken file ``VOCABULARY``; by default the environment variable TOKENIZER_DIR names it.
    The driver reads it and sends it to the tasks.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    @arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        rows = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(t, encoding)] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return found(text)
