"""The search by blocks gives what comparing every vector with every query gives."""

import numpy as np
import pytest

from tickwright.llm import top_vectors

SCHEMA = "id BIGINT, vector ARRAY<BIGINT>"


def by_hand(rows, queries, k):
    found = []
    for query, q in queries:
        scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(q, v)))), i) for i, v in rows if i != query)
        found += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("limit", [3, 1 << 40])
def test_search_equals_comparing_all(spark, monkeypatch, limit):
    for name, value in (("BLOCK_ROWS", 8), ("HELD_BLOCKS", 5), ("QUERY_ROWS", 10)):
        monkeypatch.setattr(top_vectors, name, value)
    # few different values give many ties, large ones scores beyond 64 bits
    values = np.random.default_rng(5).integers(-limit, limit, (300, 6))
    rows = [(i, v) for i, v in enumerate(values.tolist())]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = top_vectors.top_vectors(vectors, vectors.where("id % 10 = 0"), 7)
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, rows[::10], 7)


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (2, [3]), (3, []), (4, None), (5, [None, 1]), (None, [1, 1]), (6, [1, 2, 9]), (6, [1, 2, 9])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = top_vectors.top_vectors(vectors, vectors.where("id in (1, 4)"), 10)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(1, 1, 6, 5), (1, 2, 6, 5), (1, 3, 2, 3), (1, 4, 3, 0)]
    assert top_vectors.top_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_far_blocks_are_not_scored(monkeypatch):
    near, far = np.full((4, 3), 9), np.full((4, 3), 1)
    blocks = [{"ids": np.arange(4 * i, 4 * i + 4).tobytes(), "vectors": m.tobytes(), "high": m.max(0).tobytes(), "low": m.min(0).tobytes()}
              for i, m in enumerate([far, near, far])]
    scored = []
    best = top_vectors._Best(np.array([-1]), 2)
    monkeypatch.setattr(best, "add", lambda q, ids, s, add=best.add: scored.append(ids[0]) or add(q, ids, s))
    top_vectors._search(best, np.ones((1, 3), np.int64), blocks)
    assert scored == [4] and best.found[2].tolist() == [4, 5]
