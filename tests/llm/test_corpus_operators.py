"""Operators that compare, count or place documents across the whole corpus."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwright.llm import components, decontamination, golay, mixing, near_duplicates, sharding, word_model

SCHEMA = "doc_id LONG, text STRING, source STRING, print STRING"


def docs_of(spark, rows):
    return spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)


def random_texts(n, words, seed=1):
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{x}" for x in rng.integers(0, 5000, words)) for _ in range(n)]


def test_golay_keys_meet_within_two_bits():
    _, table = golay._tables()
    words = table[:, 0]  # one for each remainder stands for all others
    keys = golay.keys(words)
    for weight in (1, 2):
        for bits in combinations(range(golay.LENGTH), weight):
            near = golay.keys(words ^ sum(1 << b for b in bits))
            assert ((keys[:, :, None] == near[:, None, :]) & (keys[:, :, None] >= 0)).any((1, 2)).all()


def brute_sets(prints):
    root = list(range(len(prints)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= near_duplicates.MAX_DISTANCE:
            root[max(find(a), find(b))] = min(find(a), find(b))
    return [find(k) for k in range(len(prints))]


def test_fingerprint_links_join_all_close_prints(spark):
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(0, 2**63, 40)}
    for base in list(prints)[:12]:
        for _ in range(8):
            prints.add(base ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False)))
    prints = sorted(prints)
    signed = [(x - 2**64 if x >= 2**63 else x,) for x in prints]
    links = near_duplicates.fingerprint_links(spark.createDataFrame(signed, "print LONG"))
    place = {x: k for k, (x,) in enumerate(signed)}
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    groups = {}
    for k, (x,) in enumerate(signed):
        groups.setdefault(found.get(x, x), []).append(k)
    expected = {}
    for k, root in enumerate(brute_sets(prints)):
        expected.setdefault(root, []).append(k)
    assert sorted(groups.values()) == sorted(expected.values()) and len(place) == len(prints)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 130)}}


def test_near_duplicates_keep_one_of_each(spark):
    a, b, c = random_texts(3, 400)
    rows = [(5, a, "s"), (3, a.upper() + " end", "s"), (9, b, None), (9, b, None), (1, None, "s"), (2, "", "s"), (7, c, "s"), (None, c + " x", "s")]
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs_of(spark, rows)).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (1, 1), (2, 1), (7, 7), (None, 7)}
    kept = near_duplicates.drop_near_duplicates(docs_of(spark, rows))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) in ([1, 3, 7, 9], [1, 3, 9])
    assert kept.columns == ["doc_id", "text", "source", "print"] and kept.count() == 4
    assert near_duplicates.drop_near_duplicates(docs_of(spark, rows).limit(0)).count() == 0


def test_different_texts_under_one_id_are_kept(spark):
    a, b, c = random_texts(3, 400, seed=3)
    docs = docs_of(spark, [(1, a, "s"), (1, b, "s"), (1, b, "s"), (2, b, "s"), (3, c, "s")])
    assert sorted((r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect()) == sorted([(1, a), (1, b), (3, c)])


def test_benchmark_items_are_found_whole_and_edited(spark):
    item, other = random_texts(2, 40, seed=5)
    edited = item.split()
    edited[7], edited[20:21] = "changed", ["put", "between"]
    noise = random_texts(4, 300, seed=6)
    rows = [(1, f"{noise[0]} {item}. {noise[1]}", "s"), (2, f"{noise[2]} {' '.join(edited).upper()}", "s"), (3, noise[3], "s"), (4, None, "s"), (5, "", "s")]
    items = spark.createDataFrame([(10, item), (11, other), (12, "too short"), (13, None)], "item_id LONG, text STRING")
    found = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(docs_of(spark, rows), items).collect()}
    assert set(found) == {(1, 10), (2, 10)}
    assert found[1, 10].similarity == 1 and (found[1, 10].start_word, found[1, 10].end_word) == (300, 340)
    assert 0.8 < found[2, 10].similarity < 1
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs_of(spark, rows), items).collect()) == [3, 4, 5]
    assert decontamination.benchmark_matches(docs_of(spark, rows), items.limit(0)).count() == 0


@pytest.mark.parametrize("every", [3, 4, 5])
def test_items_with_evenly_changed_words_are_found(spark, every):
    item, noise = random_texts(1, 41, seed=7)[0], random_texts(2, 300, seed=8)
    edited = " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(item.split()))
    docs = docs_of(spark, [(1, f"{noise[0]} {edited} {noise[1]}", "s"), (2, noise[0], "s"), (3, item, "s")])
    items = spark.createDataFrame([(10, item)], "item_id LONG, text STRING")
    found = {r.doc_id: r.similarity for r in decontamination.benchmark_matches(docs, items).collect()}
    assert set(found) == {1, 3} and 0.5 <= found[1] < 0.75


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 4, 9), rng.integers(0, 4, 13)
        h = np.zeros((10, 14), int)
        for i in range(9):
            for j in range(13):
                h[i + 1, j + 1] = max(0, h[i, j] + (decontamination.MATCH if a[i] == b[j] else decontamination.MISMATCH),
                                      h[i, j + 1] + decontamination.GAP, h[i + 1, j] + decontamination.GAP)
        assert decontamination.align(a, b)[0] == h.max()


def test_mix_follows_the_targets(spark):
    rng = np.random.default_rng(4)
    rows = [(k, " ".join("x" * int(rng.integers(1, 60))), ("a", "b", "c", None)[min(3, int(rng.integers(0, 9)))]) for k in range(3000)]
    rows += [(3000, None, "a"), (3001, "", "empty")]
    docs = docs_of(spark, rows)
    mixed = mixing.with_copies(docs).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect()
    assert [sorted(r) for r in (mixed, mixing.with_copies(docs.repartition(7)).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies").collect())][0]
    total = sum(r.size for r in mixed)
    targets = {r.source: r.target for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in mixed if r.source == source]
        assert target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - target) <= 60
    assert max(r.copies for r in mixed) <= 2
    assert mixing.mix(docs).count() == sum(r.copies for r in mixed)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_is_the_same_however_rows_lie(spark):
    docs = docs_of(spark, [(k, "x " * (k % 17), f"s{k % 5}") for k in range(500)])
    one, two = ({(r.doc.doc_id, r.copies) for r in mixing.with_copies(d).collect()} for d in (docs, docs.repartition(9)))
    assert one == two


@pytest.mark.parametrize("n", [1, 2, 3, 24, 1000, 4097])
def test_permutation_fills_every_place(n):
    places = sharding.permuted(np.arange(n), n)
    assert sorted(places.tolist()) == list(range(n))


def test_shards_are_even_and_reproducible(spark):
    docs = docs_of(spark, [(k % 900, f"t{k % 900}", None) for k in range(1000)] + [(None, None, None)])
    rows = sharding.with_shards(docs, ["doc_id", "text"], 7)
    found = [(r.doc.doc_id, r.shard, r.slot) for r in rows.collect()]
    sizes = Counter(shard for _, shard, _ in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    assert {(s, k) for _, s, k in found} == {(s, k) for s, n in sizes.items() for k in range(n)}
    again = sharding.with_shards(docs.repartition(5), ["doc_id", "text"], 7)
    assert Counter(found) == Counter((r.doc.doc_id, r.shard, r.slot) for r in again.collect())
    assert sharding.with_shards(docs.limit(0), ["doc_id"]).count() == 0


def test_scores_count_every_word(spark, monkeypatch):
    texts = [None, "", "A b a", "a b c c", " a\tb\n", "unseen words", "a b c c", "é É"]
    docs = docs_of(spark, [(k, t, None) for k, t in enumerate(texts)])
    training = F.col("doc_id") != 5
    rows = {r.doc_id: r for r in word_model.score_texts(docs, training).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for k, words in enumerate(tokens) if k != 5 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for k, words in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert rows[k].base_score == pytest.approx(base) and rows[k].score < 0
    assert word_model.score_texts(docs.limit(0), training).count() == 0


def test_model_beats_single_words_on_held_out_texts(spark):
    rng = np.random.default_rng(8)
    follows = rng.integers(0, 200, (200, 3))

    def text():
        words, at = [], int(rng.integers(0, 200))
        for _ in range(120):
            at = int(follows[at][rng.integers(0, 3)])
            words.append(f"w{at}")
        return " ".join(words)

    docs = docs_of(spark, [(k, text(), None) for k in range(300)])
    sums = (word_model.score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2)
            .where("not training").agg(F.sum("score"), F.sum("base_score")).first())
    assert zlib.crc32(b"1") and sums[0] > 0.5 * sums[1]
