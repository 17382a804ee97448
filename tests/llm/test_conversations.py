"""Shared openings and repair of conversations against brute force. All turns are made up for the tests."""

import hashlib
import heapq
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from contrail.llm import prefix_trie, turn_repair
from contrail.llm.digests import sequence_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string, place string, cost string"


def _turns(spark, rows):
    """Turns with extra columns whose names clash with those of the results."""
    return spark.createDataFrame([(*r, "d", "p", "c") for r in rows], SCHEMA)


def _nodes(talks):
    """conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves and saved_tokens of every shared opening."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = {n: [m for m in members if m[:len(n)] == n] for n in members}
    child = lambda n: [m for m in below[n] if len(m) == len(n) + 1]
    own = {n: (len(c) - 1) * (len(n[-1][1]) if n else 0) for n, c in members.items()}
    return sorted(((min(c), len(n), min(members[n[:-1]]) if n else -1, len(c), len(child(n)),
                    sum(not child(m) for m in below[n]), sum(own[m] for m in below[n])) for n, c in members.items()))


def _found(trie):
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    return sorted(tuple(-1 if r[n] is None else r[n] for n in names) for r in trie.nodes.collect())


def test_trie_equals_brute_force_on_odd_turns(spark):
    rng = random.Random(3)
    talks = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "a longer turn"])) for _ in range(rng.randrange(7))]
             for c in range(60)}
    rows = [(c, i, role or None, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    trie = prefix_trie.conversation_trie(_turns(spark, [*rows, (None, 0, "user", "no conversation")]), everyone)
    assert _found(trie) == _nodes(talks)
    ends = {r.ending_conv_id: (r.conv_id, r.depth) for r in trie.ends.collect()}
    assert ends == {c: (min(d for d in talks if talks[d][:len(t)] == t), len(t)) for c, t in talks.items()}


def test_trie_of_one_hot_opening_and_of_nothing(spark):
    talks = {c: [("system", "Be kind."), ("user", "hello"), ("assistant", f"reply {c % 3}")] for c in range(3000)}
    rows = [(c, i, *t) for c, turns in talks.items() for i, t in enumerate(turns)]
    found = _found(prefix_trie.conversation_trie(_turns(spark, rows)))
    assert found[:3] == [(0, 0, -1, 3000, 1, 3, 2999 * 13 + 3 * 999 * 7), (0, 1, 0, 3000, 1, 3, 2999 * 13 + 3 * 999 * 7), (0, 2, 0, 3000, 3, 3, 2999 * 5 + 3 * 999 * 7)]
    assert _found(prefix_trie.conversation_trie(_turns(spark, []))) == []


@pytest.mark.parametrize("at_once", [1, 2, 3, 7, 1000])
def test_cut_conversations_add_up_to_the_same_sums(monkeypatch, at_once):
    monkeypatch.setattr(prefix_trie, "TABLE_ROWS", at_once)
    rows = [(c, d, 0 if d == 0 else 7 * d + (c if d > 2 else 0), d, 0, 0, c == 0 or d > 2, d == 4, 10 if c == 0 or d > 2 else 0)
            for c in range(3) for d in range(4, -1, -1)]
    table = pd.DataFrame(rows, columns=prefix_trie.ROW_FIELDS)
    parts = pd.concat(prefix_trie._shard_sums(table.iloc[i:i + 1] for i in range(len(table))))
    sums = parts.groupby(["depth", "node_a"])[["n_convs", "n_children", "n_leaves", "saved_tokens"]].sum()
    assert sums.loc[(0, 0)].tolist() == [3, 1, 3, 10 * 9] and sums.loc[(2, 14)].tolist() == [3, 3, 3, 10 * 7]


def test_slots_are_a_minimal_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 50, (5000, 2)).astype(np.uint64)
    slots = prefix_trie.assign_slots(keys)
    names = {tuple(k): s for k, s in zip(keys.tolist(), slots.tolist())}
    assert sorted(names.values()) == list(range(len(names))) and all(names[tuple(k)] == s for k, s in zip(keys.tolist(), slots.tolist()))


def _cheapest(codes):
    """Cost and audit by the shortest path over turns and places in the pattern."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, at, place = heapq.heappop(heap)
        if (at, place) in done:
            continue
        done.add((at, place))
        if at == len(codes) and place in (0, 3):
            return cost, audit
        steps = {"u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "s": {0: 1}}
        ways = [(3, "I", at, steps[r][place]) for r in "ua" if place in steps[r]]
        if at < len(codes):
            code, extra = codes[at], 3 if codes[at].isupper() else 0
            ways.append((4, "D", at + 1, place))
            if code != "x":
                ways += [(3 + extra, "R", at + 1, steps[r][place]) for r in "ua" if place in steps[r]]
                ways += [(extra, "K", at + 1, steps[r][place]) for r in code.lower() if place in steps.get(r, {})]
        for more, name, i, to in ways:
            heapq.heappush(heap, (cost + more, audit + name, i, to))


def test_cheapest_edits_equal_shortest_paths():
    rng = random.Random(5)
    for size in [*range(12)] * 20 + [150]:
        codes = "".join(rng.choice("suaoSUAOx") for _ in range(size))
        assert turn_repair.cheapest_edits(codes) == _cheapest(codes), codes


def test_repair_of_damaged_conversations(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),          # nothing to do
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 4, "assistant", "cut sho"),                # repeated, gap, truncated
            (3, None, None, None), (4, 5, "user", "Anyone?"), (None, 1, "user", "lost")]                 # blank; no answer
    fixed = turn_repair.repair(_turns(spark, rows))
    report = {r.conv_id: tuple(r)[1:] for r in fixed.report.collect()}
    assert report == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 0, 1, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 3, "KI")}
    turns = sorted(fixed.turns.filter("conv_id > 1").collect())
    assert [tuple(t) for t in turns] == [(2, 1, "user", "Hi.", "keep"), (2, 2, "assistant", "cut sho", "keep"),
                                         (4, 1, "user", "Anyone?", "keep"), (4, 2, "assistant", "", "insert")]
    nothing = turn_repair.repair(_turns(spark, []))
    assert nothing.report.count() == nothing.turns.count() == 0


def test_a_very_long_conversation_is_repaired_whole(spark):
    rows = [(1, i, "user", f"Question {i}?") for i in range(4000)]
    fixed = turn_repair.repair(_turns(spark, rows))
    assert fixed.report.first()["cost"] == 6000 and fixed.turns.count() == 4000


def test_sequence_digests_join_pieces_in_order(spark):
    rows = [(k, i, f"piece {i}") for k in ("a", "b") for i in range(5000)] + [("c", 0, ""), (None, 0, "x")]
    got = {r.k: r.sha256 for r in sequence_digests(spark.createDataFrame(rows, "k string, i int, p string").repartition(7), "k", ["i"], "p", "\n").collect()}
    whole = hashlib.sha256("\n".join(f"piece {i}" for i in range(5000)).encode()).hexdigest()
    assert got == {"a": whole, "b": whole, "c": hashlib.sha256(b"").hexdigest()}
