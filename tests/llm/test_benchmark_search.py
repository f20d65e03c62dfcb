"""Benchmark search: edited copies, short items, scripts without blanks, and items that share phrases."""

import numpy as np
import pytest

from tickwright.llm import decontamination as search

WORDS = np.array([f"w{k}" for k in range(3000)])


def index_of(texts):
    block = search.Items()
    for number, text in enumerate(texts):
        block.add(number, search.words(text))
    block.index()
    return block


def found(block, text):
    return {row[0]: row for row in block.matches(text, search.MIN_SIMILARITY)}


@pytest.mark.parametrize("step", [3, 4, 5])
@pytest.mark.parametrize("shared", ["", "which of the following answers is the right one for this question "])
def test_copies_with_every_nth_word_changed_are_found(step, shared):
    rng = np.random.default_rng(step)
    items = [shared + " ".join(rng.choice(WORDS, rng.integers(12, 60))) for _ in range(200)]
    block, hits = index_of(items), 0
    for number, item in enumerate(items):
        copy = [str(rng.choice(WORDS)) if k % step == number % step else word for k, word in enumerate(item.split())]
        text = " ".join([*rng.choice(WORDS, 50), *copy, *rng.choice(WORDS, 50)])
        hits += number in found(block, text)
    assert hits >= 0.95 * len(items)


def test_a_phrase_that_all_items_share_is_none_of_them():
    phrase = "which of the following answers is the right one for this question"
    rng = np.random.default_rng(1)
    block = index_of([f"{phrase} {' '.join(rng.choice(WORDS, 30))}" for _ in range(300)])
    assert not found(block, phrase)


def test_short_items_are_found_literally():
    block = index_of(["Lisbon", "blue whale", "", None, "...", "blue whale", "whale song now"])
    assert found(block, "The Blue-Whale, near Lisbon.") == {
        0: (0, 1.0, 2, 4, 5), 1: (1, 1.0, 4, 1, 3), 5: (5, 1.0, 4, 1, 3)}
    assert not found(block, "whale blue") and not found(block, "") and not found(block, None)


def test_items_in_scripts_without_blanks_are_found_inside_sentences():
    item = "水在标准大气压下的沸点是多少度"
    block = index_of([item, "東京"])
    assert set(found(block, f"老师问大家{item}然后等待回答")) == {0}
    assert set(found(block, f"老师问大家{item.replace('标准', '普通')}然后等待回答")) == {0}
    assert set(found(block, "彼は東京に住んでいます")) == {1}


def test_short_items_drop_no_documents_unless_asked(spark):
    docs = spark.createDataFrame([(1, "a trip to Lisbon"), (2, "at home"), (3, None)], "doc_id LONG, text STRING")
    items = spark.createDataFrame([(1, "Lisbon")], "item_id LONG, text STRING")
    assert [tuple(r)[:2] for r in search.benchmark_matches(docs, items).collect()] == [(1, 1)]
    assert search.drop_contaminated(docs, items).count() == 3
    assert sorted(r.doc_id for r in search.drop_contaminated(docs, items, min_words=1).collect()) == [2, 3]
