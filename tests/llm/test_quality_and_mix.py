"""Line-based quality rules and source mixing, on rows made up for the test."""

import collections
import inspect
import random
import re
import textwrap

import pytest

from contrail.llm import line_quality, source_mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measures(text):
    words = WORD.findall(text or "")
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    random.seed(3)
    texts = [None, "", " \n\t\n", "one", "a a a a a", "a a a a a a", "a b c d e a b c d e", "é ü #1 <b>\n\n é ü #1 <b>\r\n", "x " * 30_000]
    texts += [random.choice((" ", "\n", "\x0b")).join(random.choices("abcd", k=random.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    for r in line_quality.judge(docs).collect():
        want = _measures(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


PROSE = "The ferry left the harbour late, and nobody on board seemed to mind the rain that followed."


@pytest.mark.parametrize("line,fails", [
    (PROSE, False), ("Yes.", False), ("Chapter 3", False), ("Call +1 (555) 010-0000 before noon.", False), ("", False),
    ("He wrote that the privacy policy of the library had been discussed at length, and that in the end nobody in the room had read it before voting on it.", False),
    ("Home | News | Sports | Contact", True), ("Start » Garden » Tools", True), ("*** !!! ### $$$ !!!", True),
    ('"Yes," he said.', False), ("'No?!' - 'No!'", False), ("• Fresh bread", False), ("> quoted", False), ("- milk, 2 %", False), ("| Name | Age | City |", False),
    ("return f(x[i]);", False), ("});", False), ("if a > b:", False), ("return a | b | c", False), ("cat log | sort | uniq -c", False), ("=====", False),
    ("Buy!! this!! now!! or!! never!!", True), ("The%%% road### to&&& a village$$$", True), ("Start • Garden • Tools", True), ("home | news | sports | garden | tools | contact", True),
    ("I want to read more about whales.", False), ("Both sides agreed on the terms and conditions.", False),
    ("Wait!! What?? No!!", False), ("London / Paris / Rome", False), ("© 2021 The Example Company. All rights reserved.", True), ("Read more", True),
    ("Privacy policy | Terms of use", True), ("All rights reserved.", True), ("Please enable JavaScript to continue.", True), ("We use cookies.", True),
])
def test_lines(spark, line, fails):
    from pyspark.sql import functions as F

    assert spark.createDataFrame([(line,)], "line string").select(line_quality.line_fails(F.col("line"))).first()[0] is fails


def test_failing_lines_go_and_texts_that_lose_too_much_are_rejected(spark):
    menu = "Home | News | Sports | Contact"
    rows = [(1, f"{menu}\n{PROSE}\nAll rights reserved."), (2, "\n".join([menu] * 9 + [PROSE])), (3, None), (4, PROSE)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = line_quality.clean(docs)
    assert left.columns == docs.columns and {r.doc_id: r.text for r in left.collect()} == {1: PROSE, 4: PROSE}
    assert line_quality.clean(docs.limit(0)).count() == 0


def _targets(sizes, weights, budget, repeats):
    """Shares by weight, with the excess over each source's limit shared again until there is none."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, open_, found = budget * sum(sizes.values()), set(names), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > repeats * sizes[s]}
        if not full:
            return found | {s: left * weight[s] / total for s in open_}
        found |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_ -= full
    return found


def _mix_rows():
    random.seed(9)
    rows = [(i, " ".join(["w"] * random.randrange(1, 60)), random.choice(("a", "a", "a", "b", "c", "é", "Z", None))) for i in range(3000)]
    return rows + [(3000, None, "a"), (3001, "", "empty"), (None, "w w w", "b"), (3002, "w " * 5000, "c"), (5, "repeated row", "b"), (5, "repeated row", "b")]


def test_mix_meets_its_targets(spark):
    rows = _mix_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, size int")
    plan = source_mix.mix_plan(docs).collect()
    assert len(plan) == len(rows)
    sizes, largest = collections.Counter(), collections.Counter()
    for _, text, source in rows:
        n = len(WORD.findall(text or ""))
        sizes[source] += n
        largest[source] = max(largest[source], n)
    want = _targets(sizes, (5, 2, 1), 1.5, 2)
    source_of = {(i, len(WORD.findall(t or ""))): s for i, t, s in rows}
    taken = collections.Counter()
    for r in plan:
        source = source_of[r.id, r.size]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source]) and 0 <= r.copies <= 2
        taken[source] += r.size * r.copies
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(0.02 * target, 2 * largest[source]), source
    again = {(r.id, r.content): r.copies for r in source_mix.mix_plan(docs.repartition(7)).collect()}
    assert again == {(r.id, r.content): r.copies for r in plan}


def test_mixed_documents_come_as_often_as_planned(spark):
    docs = spark.createDataFrame([(*r, 7) for r in _mix_rows()], "doc_id long, text string, source string, size int")
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns
    got = collections.Counter((r.doc_id, r.text or "") for r in mixed.collect())
    want = collections.Counter()
    texts = collections.defaultdict(list)
    for i, t, _ in _mix_rows():
        texts[i, len(WORD.findall(t or ""))].append(t or "")
    for r in source_mix.mix_plan(docs).collect():
        want[r.id, texts[r.id, r.size][0]] += r.copies
    assert got == +want
    assert source_mix.mix(docs.limit(0)).count() == 0


def test_source_code_stays_whole(spark):
    code = inspect.getsource(textwrap)
    kept = line_quality.clean(spark.createDataFrame([(1, code)], "doc_id long, text string")).first()
    assert kept.text == code
