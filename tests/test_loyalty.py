"""Who comes back: reference SQL, and the laws of the reorder predictions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from contrail.operators.recommend import recommended
from contrail.operators.segments import with_segment
from contrail.plans import loyalty as P
from contrail.plans import loyalty_sql as S


@pytest.mark.parametrize("name,sql", [("shopper_retention_cohorts", S.SHOPPER_RETENTION_COHORTS_SQL),
                                      ("complainers_won_back", S.COMPLAINERS_WON_BACK_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


def test_cohort_laws(spark, sf001):
    rows = P.shopper_retention_cohorts(spark, sf001).collect()
    first = [r for r in rows if r.week_no == 0]
    assert {r.cohort_week for r in first} == {r.cohort_week for r in rows} and all(r.retention == 1 for r in first)
    shoppers = spark.read.parquet(f"{sf001}/purchases.parquet").select("shopper_id").distinct().count()
    assert sum(r.cohort_size for r in first) == shoppers


def test_reorder_predictions(spark, sf001):
    headers = P.O.distinct_headers(spark.read.parquet(f"{sf001}/purchases.parquet"))
    predictions, area = P.reorder_predictions(headers, spark.read.parquet(f"{sf001}/order_lines.parquet"))
    rows = predictions.collect()
    want = duck(sf001).execute("""
        WITH h AS (SELECT DISTINCT order_id, shopper_id, order_number FROM purchases),
        r AS (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY order_number DESC, order_id DESC) AS back,
                     count(*) OVER (PARTITION BY shopper_id) AS n FROM h),
        l AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
        SELECT shopper_id, product_id, count(*) FILTER (WHERE back > 1) AS orders_before, bool_or(back = 1) AS bought_again
        FROM r JOIN l USING (order_id) WHERE n > 1 GROUP BY 1, 2 HAVING orders_before > 0""").fetchall()
    assert sorted((r.shopper_id, r.product_id, r.orders_before, r.bought_again) for r in rows) == sorted(want)
    roles = {}
    for r in rows:
        assert 0 <= r.probability <= 1 and roles.setdefault(r.shopper_id, r.role) == r.role
    test = [r for r in rows if r.role == "test"]
    again = [r.probability for r in test if r.bought_again]
    rest = [r.probability for r in test if not r.bought_again]
    assert 0.1 < len({r.shopper_id for r in test}) / len(roles) < 0.3 and area > 0.5
    assert sum(again) / len(again) > sum(rest) / len(rest)


def test_predictions_without_returning_shoppers(spark, sf001):
    heads = spark.read.parquet(f"{sf001}/purchases.parquet").limit(0)
    predictions, area = P.reorder_predictions(heads, spark.read.parquet(f"{sf001}/order_lines.parquet"))
    assert predictions.count() == 0 and area is None


def test_recommendations_are_new_to_the_shopper_and_beat_chance(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    found, report = P.shopper_recommendations(P.O.distinct_headers(read("purchases")), read("order_lines"), read("products"))
    earlier, latest = {}, {}
    for shopper, product, last in duck(sf001).execute("""
        WITH h AS (SELECT DISTINCT order_id, shopper_id, order_number FROM purchases),
        r AS (SELECT *, row_number() OVER (PARTITION BY shopper_id ORDER BY order_number DESC, order_id DESC) = 1 AS last FROM h)
        SELECT DISTINCT shopper_id, product_id, last FROM r JOIN order_lines USING (order_id) SEMI JOIN products USING (product_id)""").fetchall():
        (latest if last else earlier).setdefault(shopper, set()).add(product)
    candidates = set().union(*earlier.values())
    rows = {}
    for r in found.orderBy("shopper_id", "rank").collect():
        rows.setdefault(r.shopper_id, []).append(r)
    assert set(rows) == {s for s in earlier if candidates - earlier[s]}
    for shopper, got in rows.items():
        new = candidates - earlier[shopper]
        assert [r.rank for r in got] == list(range(1, min(10, len(new)) + 1)) and len({r.product_id for r in got}) == len(got)
        assert {r.product_id for r in got} <= new and all(a.score >= b.score for a, b in zip(got, got[1:]))
        assert all(r.bought_next == (r.product_id in latest.get(shopper, ())) for r in got)
    every = [r.bought_next for got in rows.values() for r in got]
    chance = [p in latest.get(s, ()) for s in rows for p in candidates - earlier[s]]
    shares = report.first()
    assert shares.recommended == pytest.approx(sum(every) / len(every)) and shares.recommended > sum(chance) / len(chance)
    print("recommended, most bought, chance:", shares, sum(chance) / len(chance))


def test_recommendations_without_earlier_orders(spark, sf001):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    found, report = P.shopper_recommendations(read("purchases").limit(0), read("order_lines"), read("products"))
    assert found.count() == 0 and report.first().recommended is None


def test_shopper_segments(spark, sf001):
    rows = P.shopper_segments_job(spark, sf001).collect()
    want = duck(sf001).execute("""
        WITH h AS (SELECT DISTINCT order_id, shopper_id, placed_at FROM purchases),
        l AS (SELECT order_id, count(DISTINCT add_to_cart_order) AS n FROM order_lines GROUP BY 1)
        SELECT shopper_id, count(*), coalesce(sum(n), 0) / count(*),
               date_diff('second', max(placed_at), (SELECT max(placed_at) FROM h)) / 86400 FROM h LEFT JOIN l USING (order_id) GROUP BY 1""").fetchall()
    found = sorted((r.shopper_id, r.orders, r.mean_basket, r.days_idle) for r in rows)
    assert len(found) == len(want) and all(a == pytest.approx(b) for a, b in zip(found, sorted(want)))
    x = np.array([(math.log(r.orders), r.mean_basket, r.days_idle) for r in rows])
    x = (x - x.mean(0)) / x.std(0)
    segment = np.array([r.segment for r in rows])
    sizes = np.bincount(segment)
    assert len(sizes) == 5 and all(sizes > 0) and list(sizes) == sorted(sizes, reverse=True)
    centres = np.array([x[segment == s].mean(0) for s in range(5)])
    away = np.linalg.norm(x[:, None] - centres, axis=2)
    assert np.mean(away[np.arange(len(x)), segment] <= away.min(1) + 1e-9) >= 0.95


def test_segments_of_few_or_equal_rows(spark):
    rows = spark.range(12).select("id", (F.col("id") % 2).alias("kind"), F.lit(0.1).alias("same"))
    features = {"a": F.col("kind"), "b": F.col("same")}
    found = {(r.kind, r.segment) for r in with_segment(rows, features).collect()}
    assert len(found) == 2 and {s for _, s in found} == {0, 1}
    assert {r.segment for r in with_segment(rows.filter("kind = 0"), features).collect()} == {0}
    assert with_segment(rows.limit(0), features).count() == 0


def test_products_known_to_a_heavy_shopper_are_not_compared_one_by_one(spark):
    # Made-up purchases: shopper 0 knows all products but three, the others ten each.
    rows = spark.range(300).selectExpr("0L AS shopper_id", "id AS product_id").filter("product_id > 2").union(
        spark.range(300).selectExpr("1 + id DIV 10 AS shopper_id", "id AS product_id")).withColumn("n_orders", F.lit(1))
    found = recommended(rows)
    assert "array_contains(known" not in found._jdf.queryExecution().optimizedPlan().toString()
    lists = {r.shopper_id: r for r in found.collect()}
    assert {r.product_id for r in lists[0].best} == {0, 1, 2} == set(lists[0].popular)
    assert all(len(r.best) == len(r.popular) == 10 for s, r in lists.items() if s)
