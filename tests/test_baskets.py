"""Basket mining against level-wise reference SQL and hand-made baskets."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from contrail.operators import baskets as B
from contrail.plans import baskets as P
from contrail.plans import baskets_sql as S

MAX_LEN = 6

CASES = [
    ("order_baskets", S.ORDER_BASKETS_SQL),
    ("frequent_itemsets", S.frequent_itemsets_sql(MAX_LEN)),
    ("association_rules", S.association_rules_sql(MAX_LEN)),
    ("top_itemsets", S.top_itemsets_sql(MAX_LEN)),
    ("top_rules", S.top_rules_sql(MAX_LEN)),
    ("product_pair_counts", S.product_pair_counts_sql()),
    ("basket_rules_job", S.basket_rules_job_sql(MAX_LEN)),
    ("basket_report_lines", S.basket_report_lines_sql(MAX_LEN)),
    ("named_top_rules", S.named_top_rules_sql(MAX_LEN)),
    ("department_itemsets", S.department_itemsets_sql(10)),
    ("reorder_rules", S.reorder_rules_sql(MAX_LEN)),
    ("basket_recommendations", S.basket_recommendations_sql(MAX_LEN)),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_reference_depth_is_enough(spark, request, which):
    d = request.getfixturevalue(which)
    longest = P.frequent_itemsets(spark, d).agg(F.max(F.size("items"))).first()[0]
    assert longest <= MAX_LEN
    dept = P.department_itemsets(spark, d).agg(F.max(F.size("items"))).first()[0]
    assert dept <= 10


def test_hand_made_baskets(spark):
    lines = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 3), (4, 1), (4, 2), (4, 4), (5, 2), (5, 2)],
        "order_id long, product_id long",
    )
    mined = B.mine_itemsets(B.baskets(lines), 0.4)
    sets = {tuple(r.items): r.freq for r in mined.itemsets.collect()}
    assert sets == {(1,): 4, (2,): 4, (1, 2): 3, (3,): 2, (1, 3): 2}
    rules = {(tuple(r.antecedent), r.consequent): round(r.confidence, 6)
             for r in B.association_rules(mined, 0.6).collect()}
    assert rules == {((3,), 1): 1.0, ((1,), 2): 0.75, ((2,), 1): 0.75}


def test_empty_baskets_count_in_support(spark):
    # Order 3 has only a null product: it is an empty basket and counts in N.
    lines = spark.createDataFrame([(1, 7), (2, 7), (3, None)], "order_id long, product_id long")
    mined = B.mine_itemsets(B.baskets(lines), 0.7)
    assert mined.n_baskets == 3 and mined.min_freq == 3
    assert mined.itemsets.count() == 0


def test_min_count_is_exact():
    assert B.min_count(0.005, 20000) == 100
    assert B.min_count(0.005, 14743) == 74
    assert B.min_count(0.1, 30) == 3


def test_rules_across_orders_equal_brute_force(spark):
    rng = random.Random(4)
    heads, lines = [], []
    for shopper in range(60):
        for number in range(1, rng.randrange(2, 8)):
            order = len(heads) + 1
            heads += [(order, shopper, number)]
            lines += [(order, p) for p in rng.choices([1, 2, 3, 4, 5, None], k=rng.randrange(5))]
    steps = P.order_steps(spark.createDataFrame(heads + heads[:9], "order_id long, shopper_id long, order_number int"),
                          spark.createDataFrame(lines + lines[:9], "order_id long, product_id long"))
    got = {(tuple(r.antecedent), r.consequent): (r.n_both, round(r.confidence, 9), round(r.lift, 9))
           for r in B.next_basket_rules(steps, 0.05, 0.3).collect()}
    bought = {h[0]: {p for o, p in lines if o == h[0] and p} for h in heads}
    pairs = [(bought[a[0]], bought[b[0]]) for a, b in zip(heads, heads[1:]) if a[1] == b[1]]
    want, n = {}, len(pairs)
    for size in range(1, 6):
        for x in itertools.combinations(range(1, 6), size):
            first = [b for a, b in pairs if a >= set(x)]
            for y in range(1, 6):
                both = sum(y in b for b in first)
                if both >= B.min_count(0.05, n) and both / len(first) >= 0.3:
                    share = sum(y in b for _, b in pairs) / n
                    want[x, y] = (both, round(both / len(first), 9), round(both / len(first) / share, 9))
    assert got == want and any(y in x for x, y in want)


def test_itemsets_of_text_items_long_baskets_and_none(spark):
    rows = [([f"item{i:03d}" for i in range(90)],)] * 2 + [(["b", "a", "b"],)] * 98 + [([],)]
    mined = B.mine_itemsets(spark.createDataFrame(rows, "items array<string>"), 0.5)
    assert sorted((r["items"], r.freq) for r in mined.itemsets.collect()) == [(["a"], 98), (["a", "b"], 98), (["b"], 98)]
    assert mined.n_baskets == 101 and B.mine_itemsets(spark.createDataFrame([], "items array<string>")).itemsets.count() == 0
