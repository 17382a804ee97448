"""Exact and near copies against brute force, on rows made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from contrail.llm import exact_copies, simhash
from contrail.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, keep_id string, kept string, print string"


def _docs(spark, rows):
    """Documents with extra columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, "en", "k", "x", "p") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " "), (4, "a b c"), (5, "a b c"), (5, "a b c"), (5, "other"), (None, "a b c"), (None, "alone"),
       (6, "x" * 100_000), (7, "x" * 99_999 + "y"), (8, "x" * 100_000), (9, "a\nb c"), (10, "A b c")]


def test_exact_copies_of_odd_rows(spark):
    got = exact_copies.find_copies(_docs(spark, ODD)).collect()
    assert len(got) == len(ODD)
    by_text = {}
    for i, t in ODD:
        by_text.setdefault(t or "", []).append(i)
    want = sorted((str(i), str(max((x for x in by_text[t or ""] if x is not None), default=None)), len(by_text[t or ""])) for i, t in ODD)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(by_text)


def test_dropping_exact_copies_keeps_one_row_per_text_and_all_columns(spark):
    docs = _docs(spark, ODD)
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert len(rows) == len({t or "" for _, t in ODD})
    assert {(r.doc_id, r.text) for r in rows} >= {(5, "a b c"), (5, "other"), (8, "x" * 100_000), (2, ""), (None, "alone")}


def test_large_group_of_copies(spark):
    rows = [(i, "the same words again") for i in range(3000)] + [(i, f"text {i}") for i in range(3000, 6000)]
    got = exact_copies.find_copies(_docs(spark, rows)).collect()
    assert {r.group_size for r in got if r.doc_id < 3000} == {3000} and {r.keep_id for r in got if r.doc_id < 3000} == {2999}
    assert exact_copies.drop_copies(_docs(spark, rows)).count() == 3001


def _brute_groups(prints, ids, distance):
    f = np.array(prints, np.int64).view(np.uint64)
    label = np.arange(len(f))
    for i in range(len(f)):
        near = np.flatnonzero(np.bitwise_count(f ^ f[i]) <= distance)
        for j in near:
            a, b = label[i], label[j]
            if a != b:
                label[label == max(a, b)] = min(a, b)
    first = {}
    for k, i in zip(label, ids):
        first[k] = min(first.get(k, i), i)
    return {i: first[k] for k, i in zip(label, ids)}


def test_near_groups_equal_brute_force(spark):
    random.seed(5)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for i in range(60):
        text = random.choices(words, k=random.choice((4, 40, 200)))
        for k in range(random.choice((1, 1, 2, 8))):
            rows.append((len(rows), " ".join(text)))
            text = list(text)
            text[random.randrange(len(text))] = random.choice(words)
    rows += [(len(rows), None), (len(rows) + 1, " \n"), (len(rows) + 2, "one"), (len(rows) + 3, "One")]
    got = {r.doc_id: r for r in simhash.near_groups(_docs(spark, rows)).collect()}
    prints = [simhash.fingerprint(t) for _, t in rows]
    assert [got[i].print for i, _ in rows] == prints
    assert {i: r.component_id for i, r in got.items()} == _brute_groups(prints, [i for i, _ in rows], 3)
    left = simhash.drop_near_copies(_docs(spark, rows))
    assert sorted(r.doc_id for r in left.collect()) == sorted({r.component_id for r in got.values()})


def test_split_buckets_lose_no_link(spark, monkeypatch):
    """Fingerprints in one tight group, with buckets that hold far more than one verification may."""
    random.seed(6)
    base = random.getrandbits(64)
    values = {base}
    while len(values) < 400:
        values.add(random.choice(sorted(values)) ^ (1 << random.randrange(24)) ^ (1 << random.randrange(24)))
    prints = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    monkeypatch.setattr(simhash, "PART_ROWS", 50)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    got = {}
    for p in prints:
        got.setdefault(roots.get(p, p), set()).add(p)
    want = {}
    for p, first in _brute_groups(prints, prints, 3).items():
        want.setdefault(first, set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
    assert links.count() < 400 * 64


@pytest.mark.parametrize("n", [10, 10**6, 10**10])
def test_thresholds_cover_every_pair_within_the_distance(n):
    shares = np.array([[2.0**-16, 2.0**-12, 2.0**-9], [0.5, 0.2, 0.1], [2.0**-16, 2.0**-12, 2.0**-9], [2.0**-10, 2.0**-8, 2.0**-6]])
    masks = simhash.bucket_masks([list(range(k, k + 16)) for k in (0, 16, 32, 48)], simhash.allocate(shares, n, 3))
    random.seed(n)
    for _ in range(2000):
        differing = sum(1 << b for b in random.sample(range(64), 3))
        assert any(m & differing == 0 for m in np.array(masks, np.int64).view(np.uint64).tolist())


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 300), (300, 250)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 200: 200, 250: 200, 300: 200}


def test_empty_tables(spark):
    empty = _docs(spark, [])
    assert exact_copies.find_copies(empty).count() == 0 and exact_copies.drop_copies(empty).count() == 0
    assert simhash.near_groups(empty).count() == 0 and simhash.drop_near_copies(empty).count() == 0


def test_digest_is_of_the_whole_text(spark):
    from pyspark.sql import functions as F

    got = exact_copies.find_copies(_docs(spark, ODD), carry={"sha": F.sha2("text", 256)}).filter("doc_id = 7").first()
    assert got.sha == hashlib.sha256(ODD[10][1].encode()).hexdigest()
