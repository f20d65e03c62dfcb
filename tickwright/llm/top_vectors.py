"""Exact search for the vectors of highest inner product, block by block.

Every component is a term whose weight is its value.  The vectors are laid out in ranges of similar ones and packed into
blocks, each with the largest and smallest weight of every term.  A query's weights and these extremes bound the score of
all vectors in a block.  Each task takes a query's blocks from the highest bound down, scores them through the block's own
rows, and stops once the bounds fall below the k-th score found.  Queries come in blocks of bounded size, too; each such
block is sent to all tasks, so no row is paired with a query in a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.text import cut_lineage

BLOCK_ROWS = 256
# Blocks that a task holds, and orders for each query, at once.
HELD_BLOCKS = 128
QUERY_ROWS = 8192
_BLOCK = "ids binary, vectors binary, high binary, low binary"
_EXACT = float(1 << 53)
_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of whole numbers as rows of one matrix, short ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, vector)`` as blocks of up to ``size`` rows with the extremes of each component."""
    def block(rows: pa.Table) -> pa.RecordBatch:
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"].combine_chunks())
        parts = [ids, vectors, vectors.max(0), vectors.min(0)]
        return pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], names=["ids", "vectors", "high", "low"])

    held, count = [], 0
    for batch in batches:
        while batch.num_rows:
            part, batch = batch.slice(0, size - count), batch.slice(size - count)
            held.append(part)
            count += part.num_rows
            if count == size:
                yield block(pa.Table.from_batches(held))
                held, count = [], 0
    if count:
        yield block(pa.Table.from_batches(held))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two matrices of whole numbers; what 64 bits can't hold stops at their ends."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = [np.abs(m.astype(np.float64)).max(initial=0) for m in (a, b)]
    if largest[0] * largest[1] * width < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), _LEAST, _GREATEST).astype(np.int64)


class _Best:
    """The ``k`` best ``(score, id)`` of each query so far; among equal scores the smaller id is better."""

    def __init__(self, query_ids: np.ndarray, k: int) -> None:
        self.query_ids, self.k = query_ids, k
        self.kth = np.full(len(query_ids), _LEAST)
        self.found = [np.empty(0, np.int64)] * 3

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        """Those of the scores (a row for each query) that can still be among the best."""
        least, own = self.kth[queries], ids == self.query_ids[queries][:, None]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(np.where(own, _LEAST, scores), -self.k, axis=1)[:, -self.k])
        rows, places = np.nonzero((scores >= least[:, None]) & ~own)
        return queries[rows], scores[rows, places], ids[places]

    def merge(self, parts: list[tuple[np.ndarray, ...]]) -> None:
        query, score, at = (np.concatenate(c) for c in zip(self.found, *parts, strict=True))
        order = np.lexsort((at, ~score, query))
        query, score, at = query[order], score[order], at[order]
        starts = np.searchsorted(query, query)
        place = np.arange(len(query)) - starts
        last = place == self.k - 1
        self.kth[query[last]] = score[last]
        self.found = [c[place < self.k] for c in (query, score, at)]


def _search(best: _Best, queries: np.ndarray, blocks: list[dict]) -> None:
    """Take the held blocks' vectors into ``best``."""
    width = [len(b["high"]) // 8 for b in blocks]
    extremes = np.zeros((2, len(blocks), max(queries.shape[1], *width)), np.int64)
    for i, b in enumerate(blocks):
        extremes[0, i, :width[i]], extremes[1, i, :width[i]] = (np.frombuffer(b[c], np.int64) for c in ("high", "low"))
    extremes = extremes[:, :, :queries.shape[1]]
    bounds = products(np.hstack((np.maximum(queries, 0), np.minimum(queries, 0))), np.hstack(tuple(extremes)))
    order = np.argsort(~bounds, axis=1, kind="stable")
    alive, start, step = np.arange(len(queries)), 0, 1
    # One block for each query first, then twice as many each time, so that queries share the work on a block.
    while start < len(blocks) and len(alive):
        chosen = order[alive, start:start + step]
        rows, places = np.nonzero(bounds[alive[:, None], chosen] >= best.kth[alive][:, None])
        wanted, query = chosen[rows, places], alive[rows]
        by_block = np.argsort(wanted, kind="stable")
        parts = []
        for some in np.split(by_block, np.flatnonzero(np.diff(wanted[by_block])) + 1):
            if len(some):
                block = blocks[wanted[some[0]]]
                ids = np.frombuffer(block["ids"], np.int64)
                vectors = np.frombuffer(block["vectors"], np.int64).reshape(len(ids), -1)
                parts.append(best.add(query[some], ids, products(queries[query[some]], vectors)))
        best.merge(parts)
        alive, start, step = np.unique(query), start + step, 2 * step


def _best_of_task(batches: Iterator[pa.RecordBatch], ids: bytes, vectors: bytes, k: int) -> Iterator[pa.RecordBatch]:
    query_ids = np.frombuffer(ids, np.int64)
    queries = np.frombuffer(vectors, np.int64).reshape(len(query_ids), -1)
    best, held = _Best(query_ids, k), []
    for batch in batches:
        for block in batch.to_pylist():
            held.append(block)
            if len(held) == HELD_BLOCKS:
                _search(best, queries, held)
                held = []
    if held:
        _search(best, queries, held)
    query, score, at = best.found
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, query_ids[query], at, score)], names=["query", "query_id", "id", "score"])


def top_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Both tables have an ``id`` (long) and a ``vector`` of whole numbers (array of long); other columns are ignored.  Among equal
    scores the smaller id comes first.  Vectors under the query's own id are left out.  Of different length, the shorter counts as
    filled up with zeros.  Rows with a null id, vector or component take no part.  Repeated rows are candidates of their own, but
    repeated queries are answered once.  Scores beyond 64 bits count as the largest or smallest long.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select("id", "vector").where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))

    strongest = [F.array_position("vector", extreme("vector")) for extreme in (F.array_max, F.array_min)]
    blocks = cut_lineage(usable(vectors).repartitionByRange(*strongest, "id").sortWithinPartitions(*strongest, "id")
                         .mapInArrow(lambda batches: _packed(batches, BLOCK_ROWS), _BLOCK))
    asked = cut_lineage(usable(queries).distinct())
    parts = max(1, math.ceil(asked.count() / QUERY_ROWS))
    packed = asked.repartition(parts).mapInArrow(lambda batches: _packed(batches, 2 * QUERY_ROWS), _BLOCK).select("ids", "vectors")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def answers(ids: bytes, rows: bytes) -> DataFrame:
        found = blocks.mapInArrow(lambda batches: _best_of_task(batches, ids, rows, k), "query long, query_id long, id long, score long")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

    found = [cut_lineage(answers(bytes(block["ids"]), bytes(block["vectors"]))) for block in packed.toLocalIterator()]
    return reduce(DataFrame.union, found, vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long"))
