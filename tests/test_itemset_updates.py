"""Itemsets that each month's baskets update, against mining everything again."""

import random
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from contrail.operators import baskets as B
from contrail.operators.itemset_updates import add_month, count_sets, monthly_itemsets
from contrail.plans import baskets as P
from contrail.sources.tables import order_lines, purchases


def _frame(spark, baskets):
    return spark.createDataFrame([(sorted(b),) for b in baskets], "items array<long>")


def _contents(df):
    return {(r["month"], tuple(r["items"])): (r["freq"], r["change"]) for r in df.collect()}


def _changes(frequent):
    """Rows to expect from the frequent sets of each month and a way to count any set by then."""
    want, before = {}, set()
    for month, sets, count in frequent:
        want |= {(month, s): (count(s), "new" if s not in before else "kept" if s in sets else "dropped") for s in before | set(sets)}
        before = set(sets)
    return want


def test_each_month_equals_brute_force_over_all_baskets_so_far(spark, tmp_path):
    random.seed(11)
    months = [date(2026, 1, 1), date(2026, 2, 1), date(2026, 4, 1), date(2026, 5, 1)]
    # The products in fashion change from month to month, so that sets appear and drop out.
    batches = [[set(random.choices(range(first, first + 8), k=random.randrange(7))) for _ in range(n)]
               for first, n in ((0, 60), (3, 90), (6, 200), (6, 1))]
    so_far, frequent = [], []
    for month, batch in zip(months, batches):
        assert add_month(_frame(spark, batch), month, str(tmp_path), 0.07)
        so_far = so_far + batch
        count = lambda s, all_=so_far: sum(set(s) <= b for b in all_)
        every = {c for b in so_far for k in range(1, len(b) + 1) for c in combinations(sorted(b), k)}
        frequent.append((month, [s for s in every if count(s) >= B.min_count(0.07, len(so_far))], count))
    want = _changes(frequent)
    assert {change for _, change in want.values()} == {"new", "kept", "dropped"}
    assert _contents(monthly_itemsets(spark, str(tmp_path))) == want

    assert not add_month(_frame(spark, [{1, 2}] * 500), months[1], str(tmp_path), 0.07)
    with pytest.raises(ValueError, match="2026-05-01"):
        add_month(_frame(spark, [{1}]), date(2026, 3, 1), str(tmp_path), 0.07)
    assert _contents(monthly_itemsets(spark, str(tmp_path))) == want


def test_sets_are_counted_in_whole_baskets(spark):
    baskets = [[1, 2, 3, 9], [2, 3], [1, 3, 9], [], [9]]
    sets = [[1, 9], [2], [1, 2, 3, 9], [3, 7], [9]]
    got = {tuple(r["items"]): r["n"] for r in count_sets(_frame(spark, baskets), _frame(spark, sets)).collect()}
    assert got == {(1, 9): 2, (2,): 2, (1, 2, 3, 9): 1, (3, 7): 0, (9,): 3}
    assert count_sets(_frame(spark, baskets), _frame(spark, sets).limit(0)).count() == 0


def test_a_load_that_stopped_early_is_ignored(spark, tmp_path):
    month = date(2026, 1, 1)
    _frame(spark, [{5}] * 9).write.parquet(f"{tmp_path}/{month}-stopped/baskets")
    assert monthly_itemsets(spark, str(tmp_path)).count() == 0
    assert add_month(_frame(spark, [{1}, set()]), month, str(tmp_path))
    assert _contents(monthly_itemsets(spark, str(tmp_path))) == {(month, (1,)): (1, "new")}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_last_month_equals_mining_all_orders(spark, request, which):
    d = request.getfixturevalue(which)
    got = P.itemset_updates_job(spark, d)
    last = got.filter(F.col("month") == got.agg(F.max("month")).first()[0]).filter("change <> 'dropped'")
    ordered = order_lines(spark, d).join(purchases(spark, d).filter("placed_at IS NOT NULL"), "order_id", "left_semi")
    want = B.mine_itemsets(B.baskets(ordered)).itemsets
    contents = lambda df: {(tuple(r["items"]), r["freq"]) for r in df.collect()}
    assert contents(last) == contents(want)
