"""Groups of terms that texts use together."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.baskets import mine_itemsets


def term_links(docs: DataFrame, terms: str | Column = "terms", min_support: float = 0.005) -> DataFrame:
    """Pairs of different terms (``a`` before ``b``) that at least ``ceil(min_support x N)`` of the N texts hold both, and how many do."""
    mined = mine_itemsets(docs.select(F.array_distinct(terms).alias("items")), min_support, longest=2)
    return mined.itemsets.filter("size(items) = 2").select(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("freq").alias("weight"))


def merged_groups(links: dict[tuple[str, str], int]) -> dict[str, str]:
    """The group of every linked term, named by the group's first term.

    Groups grow by modularity: the two that hold the most weight between them beyond what
    their strengths lead one to expect are merged, until no two do. Equal gains go by name.
    """
    between: dict[str, dict[str, int]] = {}
    for (a, b), weight in links.items():
        between.setdefault(a, {})[b] = weight
        between.setdefault(b, {})[a] = weight
    strength = {term: sum(near.values()) for term, near in between.items()}
    group, twice = {term: term for term in between}, sum(strength.values())

    def gain(a: str, b: str) -> int:
        return twice * between[a][b] - strength[a] * strength[b]

    queue = [(-gain(a, b), *sorted((a, b))) for a, b in links]
    heapq.heapify(queue)
    while queue and queue[0][0] < 0:
        lost, a, b = heapq.heappop(queue)
        if a not in between or b not in between[a] or -lost != gain(a, b):
            continue  # one of the two has grown since
        strength[a] += strength[b]
        group[b] = a
        for other, weight in between.pop(b).items():
            del between[other][b]
            if other != a:
                between[a][other] = between[other][a] = between[a].get(other, 0) + weight
        for other in between[a]:
            heapq.heappush(queue, (-gain(a, other), *sorted((a, other))))
    for term in sorted(group):  # a group's name comes before its other terms
        group[term] = group[group[term]]
    return group


def term_groups(docs: DataFrame, terms: str | Column = "terms", min_support: float = 0.005) -> DataFrame:
    """Every linked term with its ``group_name`` and ``strength``, the sum of its links' weights.

    Spark counts the links. Only they are brought together to be grouped: there are at most
    ``1 / min_support`` times as many as a text has pairs of terms on average, however many texts there are.
    """
    links = {(r["a"], r["b"]): r["weight"] for r in term_links(docs, terms, min_support).collect()}
    strength: dict[str, int] = {}
    for pair, weight in links.items():
        for term in pair:
            strength[term] = strength.get(term, 0) + weight
    rows = [(term, name, strength[term]) for term, name in merged_groups(links).items()]
    return docs.sparkSession.createDataFrame(rows, "term string, group_name string, strength long")
