"""Groups of terms used together, against merging by the plain definition."""

import random
from collections import Counter
from itertools import combinations

import pytest

from contrail.functions.text import topic_terms
from contrail.operators.baskets import min_count
from contrail.operators.term_groups import merged_groups, term_groups
from contrail.plans import text as P
from contrail.sources.tables import tweets


def _merged(links):
    """Every pair of groups weighed anew at each step."""
    terms = {t for pair in links for t in pair}
    groups, total = {t: {t} for t in terms}, sum(links.values())
    strength = lambda g: sum(w for pair, w in links.items() for t in pair if t in g)
    while True:
        gains = []
        for a, b in combinations(sorted(groups), 2):
            shared = sum(w for (x, y), w in links.items() if x in groups[a] and y in groups[b] or y in groups[a] and x in groups[b])
            gains.append((-(2 * total * shared - strength(groups[a]) * strength(groups[b])), a, b))
        best = min(gains, default=(0,))
        if best[0] >= 0:
            return {t: name for name, members in groups.items() for t in members}
        groups[best[1]] |= groups.pop(best[2])


def test_groups_equal_the_plain_definition():
    random.seed(2)
    for _ in range(150):
        pairs = list(combinations("abcdefgéZ"[:random.randrange(2, 10)], 2))
        links = {tuple(sorted(p)): random.randrange(1, 5) for p in random.sample(pairs, random.randrange(1, len(pairs) + 1))}
        assert merged_groups(links) == _merged(links), links
    assert merged_groups({}) == {}


def test_planted_groups_are_found(spark):
    random.seed(4)
    themes = [["baggage", "carousel", "claim", "lost"], ["delay", "gate", "runway", "wait"]]
    docs = [(random.sample(random.choice(themes), 3) * 2,) for _ in range(300)] + [(["baggage", "delay"],)] * 4 + [([],), (["alone"],)]
    got = term_groups(spark.createDataFrame(docs, "terms array<string>")).collect()
    assert {r["term"]: r["group_name"] for r in got} == {t: theme[0] for theme in themes for t in theme}
    assert term_groups(spark.createDataFrame([], "terms array<string>")).count() == 0


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_groups_of_posts(spark, request, which):
    d = request.getfixturevalue(which)
    posts = [set(r[0]) for r in tweets(spark, d).filter("text IS NOT NULL").select(topic_terms("text")).collect()]
    counts = Counter(pair for terms in posts for pair in combinations(sorted(terms), 2))
    links = {pair: n for pair, n in counts.items() if n >= min_count(0.005, len(posts))}
    strength = Counter()
    for pair, n in links.items():
        strength.update(dict.fromkeys(pair, n))
    got = P.term_groups(spark, d).collect()
    assert got and {r["term"]: (r["group_name"], r["strength"]) for r in got} == {t: (g, strength[t]) for t, g in merged_groups(links).items()}
