"""Toxicity grades and personal data: held-out accuracy, exact rules and odd rows. All texts are made up for the test."""

import random
import re
import time
from itertools import product

import numpy as np
import pytest

from contrail.llm import char_tagger, personal_data, toxicity
from contrail.llm.storage import hashed_sample

PLAIN = ["the", "road", "to", "a", "village", "was", "long", "and", "we", "walked", "until", "evening", "came", "down"]
RUDE = ["idiot", "scum", "moron", "trash", "loser"]


def _toxic_texts(n, seed):
    random.seed(seed)
    texts, toxic = [], []
    for k in range(n):
        words = random.choices(PLAIN, k=random.randrange(5, 60))
        for _ in range(random.choice((1, 2, 5)) if k % 4 == 0 else 0):
            words.insert(random.randrange(len(words)), random.choice(RUDE))
        texts.append(" ".join(words))
        toxic.append(k % 4 == 0)
    return texts, np.array(toxic)


def test_toxicity_on_held_out_texts(spark):
    texts, toxic = _toxic_texts(800, 1)
    grades = toxicity.severity_grades(texts, toxic)
    assert set(grades) == {0, 1, 2} and ((grades > 0) == toxic).all()
    model = toxicity.fit(texts, grades)
    assert model.thresholds == sorted(model.thresholds)
    texts, toxic = _toxic_texts(400, 2)
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, "x"), (-1, "", "x"), (-2, "road " * 50_000, "x")]
    graded = toxicity.grade(spark.createDataFrame(rows, "doc_id long, text string, grade string"), model).collect()
    assert np.mean([(r.grade > 0) == toxic[r.doc_id] for r in graded if r.doc_id is not None and r.doc_id >= 0]) > 0.98
    assert all(r.grade == 0 for r in graded if r.doc_id is None or r.doc_id < 0)
    many = {r.doc_id: r.severity for r in graded if r.doc_id is not None and r.doc_id >= 0 and toxic[r.doc_id]}
    rude = {i: len(set(texts[i].split()) & set(RUDE)) for i in many}
    assert np.mean([s for i, s in many.items() if rude[i] >= 3]) > np.mean([s for i, s in many.items() if rude[i] == 1]) + 0.5


@pytest.mark.parametrize("grades,want", [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_toxicity_without_a_choice_of_grades(grades, want):
    assert round(toxicity.fit(["a b"] * len(grades), np.array(grades, np.int64)).severity("a b")) == want


def test_sample_is_bounded_and_skips_odd_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(50, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(51)] + [(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    whole = toxicity.labelled_sample(docs, labels, "toxic", most=1000)
    assert whole["id"].tolist() == list(range(50)) and whole["label"].tolist() == [i % 2 for i in range(50)]
    assert len(toxicity.labelled_sample(docs, labels, "toxic", most=10)) <= 10


@pytest.mark.parametrize("n", [0, 5, 1000, 20_000])
def test_hashed_sample_has_its_size(spark, n):
    rows = spark.range(n).withColumnRenamed("id", "doc_id")
    got = sorted(r.doc_id for r in hashed_sample(rows, "doc_id", 900).collect())
    assert min(n, 900) * 0.97 <= len(got) <= 900
    assert got == sorted(r.doc_id for r in hashed_sample(rows.repartition(5), "doc_id", 900).collect())


def _brute(text):
    """The rules as plain patterns, which are slow on long runs of letters."""
    spans = []
    for kind, pattern in (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
                          ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            check = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")) or kind == "phone" and 9 <= len(digits) <= 15
                    or kind == "card" and 13 <= len(digits) <= 19 and check % 10 == 0):
                spans.append((kind, *m.span()))
    return spans


def test_rules_equal_plain_patterns():
    random.seed(8)
    parts = ["@", ".", "a", "b-c", "1", "22", "255", "256", "+", "-", " ", "(", ")", "4111111111111111", "4111 1111 1111 1111", "é", "_", "x@y.de", "1.2.3.4", "+49 30 1234567"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randrange(1, 14)))
        assert personal_data.rule_spans(text) == _brute(text), text
    assert personal_data.rule_spans("a" * 200_000 + "@b.c " + "9" * 200_000 + "@") == [("email", 0, 200_004)]


@pytest.fixture(scope="module")
def tagger():
    background = [" ".join(random.Random(k).choices(PLAIN, k=80)) + "." for k in range(200)]
    return background, personal_data.fit(personal_data.labelled_examples(background, n=5000), rounds=250)


def test_tagger_finds_unusual_spellings_in_held_out_texts(tagger):
    background, model = tagger
    found = wanted = wrong = 0
    examples = personal_data.labelled_examples(background, n=600, seed=99)
    for (text, spans), got in zip(examples, personal_data.tagged_spans([t for t, _ in examples], model)):
        want = {(k, a, b) for k, a, b in spans if a >= 0 and b <= len(text) and personal_data.holds(k, text[a:b])}
        found, wanted, wrong = found + len(want & set(got)), wanted + len(want), wrong + len({s for s in got if not any(s[1] < b and a < s[2] for _, a, b in spans)})
    assert found > 0.7 * wanted and wrong < 0.05 * wanted


def test_every_made_up_item_has_a_sign():
    made = random.Random(6)
    for kind in personal_data.KINDS * 500:
        item = personal_data._made_up(kind, made)
        assert all(personal_data.SIGN.search(x) for x in (item, item.upper(), item.title())), item


def test_tagger_reads_spelled_addresses_far_from_digits(tagger):
    addresses = ["jane(at)example.com", "jane [at] example.com", "jane (at) mail (Dot) com"]
    texts = [f"{'walked until evening ' * 20}{a} {'and the road was long ' * 20}" for a in addresses]
    assert all(personal_data._windows(t) for t in texts)
    found = [[t[a:b] for _, a, b in spans] for t, spans in zip(texts, personal_data.tagged_spans(texts, tagger[1]))]
    assert found[:2] == [[a] for a in addresses[:2]]


def test_personal_data_table(spark, tagger):
    text = "Write to jo.b@mail.example.com or call +1 (555) 010-0199; 10.0.0.7 is down."
    far = "walked " * 20_000 + text
    rows = [(1, text), (2, None), (3, ""), (4, "We walked until evening."), (5, far), (5, far)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, personal_data string")
    got = personal_data.find_personal_data(docs, tagger[1]).collect()
    exact = lambda r: [(s.kind, r.text[s.start:s.end]) for s in r.personal_data if s.by_rule]
    want = [("email", "jo.b@mail.example.com"), ("ip", "10.0.0.7"), ("phone", "+1 (555) 010-0199")]
    assert [exact(r) for r in got] == [want, [], [], [], want, want]
    assert not got[3].personal_data
    assert personal_data.find_personal_data(docs.limit(0), tagger[1]).count() == 0


def test_span_rich_text_takes_seconds(tagger):
    text = " ".join(f"10.{k % 256}.{k // 256 % 256}.7 up," for k in range(100_000))
    start = time.monotonic()
    exact = personal_data.rule_spans(text)
    assert len(exact) == 100_000 and personal_data.apart(exact, exact) == []
    assert personal_data.apart([("ip", e, e + 1) for _, _, e in exact], exact) == [("ip", e, e + 1) for _, _, e in exact]
    assert time.monotonic() - start < 10


def test_overlap_equals_brute_force():
    random.seed(3)
    some = lambda: [("ip", a, a + random.randrange(1, 9)) for a in random.choices(range(60), k=random.randrange(6))]
    for _ in range(2000):
        spans, others = some(), some()
        assert personal_data.apart(spans, others) == [s for s in spans if not any(s[1] < b and a < s[2] for _, a, b in others)]


def test_best_path_over_blocks_equals_all_paths():
    rng = np.random.default_rng(5)
    weights = [np.zeros(1)] * 6
    for _ in range(20):
        model = char_tagger.Tagger(*weights, rng.normal(size=(3, 3)))
        blocks, starts = rng.normal(size=(4, 2, 3)), np.array([True, False, False, True])
        got = model.best_path(blocks, starts)
        for part in (slice(0, 3), slice(3, 4)):
            scores = blocks[part].reshape(-1, 3)
            value = lambda tags: sum(model.moves[a, b] + s[b] for a, b, s in zip((0, *tags), tags, scores))
            assert tuple(got[part].ravel()) == max(product(range(3), repeat=len(scores)), key=value)


def test_items_on_the_borders_of_windows_are_found_whole(tagger):
    texts = [f"{('walked until evening ' * 30)[k:]}jane(at)example.com{' and the road was long' * 20}" for k in range(128)]
    found = [[t[a:b] for _, a, b in spans] for t, spans in zip(texts, personal_data.tagged_spans(texts, tagger[1]))]
    assert found == [["jane(at)example.com"]] * len(texts)


def test_gradient_of_the_tagger_lowers_its_loss():
    x = np.random.default_rng(1).integers(97, 123, (300, 20))
    tags = (x == 101).astype(np.int64) | np.roll(x == 101, 1, 1)  # an e and the character after it
    model = char_tagger.train(x, tags, 2, size=8, rounds=150)
    assert (model.tags(x) == tags)[:, 1:].mean() > 0.97
