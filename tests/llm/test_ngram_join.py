"""Groups of similar n-gram sets against brute force, on texts made up for the test."""

import random

import numpy as np
import pytest

from contrail.llm import ngram_join


def _grams(text, size=4):
    words = (text or "").lower().split()
    size = min(size, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def _components(sets, percent=85):
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def _family(rng, words, copies, edits):
    base = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(400)) for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randrange(edits)):
            text[rng.randrange(words)] = f"new{rng.randrange(10**6)}"
        yield " ".join(text)


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    passage = " ".join(f"common{i}" for i in range(60))
    texts = [t for words, copies, edits in [(9, 12, 2), (40, 40, 4), (150, 60, 9), (700, 25, 40), (5000, 6, 200)]
             for t in _family(rng, words, copies, edits)]
    texts += [f"{passage} {t}" for t in _family(rng, 12, 30, 6)] + [None, "", " \n", "one", "One", "one two three", "a b c d", "A B c d"]
    texts += texts[:20]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, root string, need int")
    got = {r.doc_id: (r.n_ngrams, r.component_id) for r in ngram_join.similar_groups(docs).collect()}
    sets = {i: _grams(t) for i, t in enumerate(texts)}
    want = _components(sets)
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    assert 50 < len(set(want.values())) < len(want) - 50  # both linked texts and lone ones


def test_rows_without_an_id_repeated_rows_and_an_empty_table(spark):
    rows = [(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (2, "a b c d e"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_ngrams, r.component_id or 0) for r in ngram_join.similar_groups(docs).collect())
    assert got == [(0, 0, 0), (0, 2, 0), (2, 2, 2), (4, 2, 2), (4, 2, 2)]
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_large_groups_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_SETS", 10)
    texts = list(_family(random.Random(7), 60, 80, 5))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = _components({i: _grams(t) for i, t in enumerate(texts)})
    assert {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs).collect()} == want


@pytest.mark.parametrize("size", [6, 7, 15, 16, 17, 40, 100, 128, 129, 400, 3000])
def test_similar_sets_share_as_many_segments_as_promised(size):
    rng = np.random.default_rng(size)
    for _ in range(30):
        a = np.unique(rng.integers(0, 2**64, size, np.uint64))
        drop = int(rng.integers(0, size * 15 // 100 + 1))
        add = max(0, 100 * (size - drop) // 85 - size)
        b = np.unique(np.r_[a[drop:], rng.integers(0, 2**64, add, np.uint64)])
        if 100 * (size - drop) >= 85 * (size + add) and drop + add:
            (x, least_x), (y, least_y) = ngram_join.segments(a, 85), ngram_join.segments(b, 85)
            assert np.intersect1d(x, y).size >= max(1, min(least_x, least_y))


def test_passages_quoted_everywhere_do_not_bring_different_texts_together(spark):
    quoted = list(range(10))
    rows = [(i, 12, quoted + [100 + 10 * (i // 2) + k for k in range(10)]) for i in range(40)]
    sets = spark.createDataFrame(rows, "id long, need int, segments array<long>")
    found = {r["node"]: r["root"] for r in ngram_join._candidate_groups(sets).collect()}
    assert found == {i: i - i % 2 for i in range(40)}
