"""Spelling variants equal those found by comparing every word with every other."""

import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tickwright.llm import spelling


def near(a, b):
    """Whether one letter inserted, deleted or replaced makes ``b`` of ``a``."""
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    return a != b and (any(b in (x + y[1:], x + b[len(x):len(x) + 1] + y[1:], x + b[len(x):len(x) + 1] + y) for x, y in cuts))


def by_hand(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [re.sub("[A-Z]", lambda m: m[0].lower(), w)])
    words = {w: n for w, n in counts.items() if len(w) >= spelling.MIN_LETTERS and n >= spelling.MIN_COUNT}
    form, found = {}, {}
    for word, n in words.items():
        others = [w for w in words if near(word, w)]
        best = min(others, key=lambda w: (-words[w], w), default=None)
        form[word] = best if best and words[best] >= spelling.RATIO * n else None
        found[word] = (n, len(others))

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), *found[w], words.get(form[w], -1)) for w in words)


def test_variants_equal_comparing_all_words(spark):
    # made-up words from few letters, with slips and very different frequencies
    rng = random.Random(3)
    words = ["".join(rng.choices("abÉé", k=rng.randint(7, 9))) for _ in range(120)]
    texts = [None, "", "short words only", " ".join(["Ab" * 300, "ab" * 299 + "a"] * 2)]
    texts += [" ".join([w] * rng.choice([1, 2, 3, 30, 400])) for w in words]
    texts += [" ".join(["letterings"] * 400 + ["leterings"] * 30 + ["leterngs"] * 2)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text STRING, word INT")
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, -1 if r.form_n is None else r.form_n)
                 for r in spelling.spelling_variants(docs).collect())
    assert got == by_hand(texts)
    assert any(r[1] and r[2] != r[1] for r in got)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


_words = st.text("abc", min_size=7, max_size=12)


@settings(max_examples=300, deadline=None)
@given(_words, st.integers(0, 12), st.sampled_from(["", "a", "c"]), st.booleans(), st.sets(st.text("abc$", min_size=2, max_size=3)))
def test_near_words_share_a_part_whatever_is_frequent(word, at, letter, insert, frequent):
    other = word[:at] + letter + word[at + (not insert):]
    assert spelling.unaffected_parts(word, frequent) & spelling.unaffected_parts(other, frequent)


@settings(max_examples=300, deadline=None)
@given(st.integers(61, 131), st.integers(0, 131), st.sampled_from(["", "x"]), st.booleans())
def test_long_near_words_share_a_part(size, at, letter, insert):
    word = ("abcdefg" * 20)[:size]
    other = word[:at] + letter + word[at + (not insert):]
    assert spelling.unaffected_parts(word, set()) & spelling.unaffected_parts(other, set())
