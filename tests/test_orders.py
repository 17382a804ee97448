"""Order analyses against reference SQL, and the approximate ones against exact counts."""

import datetime as dt

import math

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from contrail.operators import orders as O
from contrail.plans import feedback, orders as P
from contrail.plans import orders_sql as S

CASES = [
    ("purchases_dedup_load", S.PURCHASES_DEDUP_LOAD_SQL),
    ("order_lines_validate", S.ORDER_LINES_VALIDATE_SQL),
    ("basket_size_distribution", S.BASKET_SIZE_DISTRIBUTION_SQL),
    ("hourly_order_volume", S.HOURLY_ORDER_VOLUME_SQL),
    ("order_logging_delay", S.ORDER_LOGGING_DELAY_SQL),
    ("department_daily_lines", S.DEPARTMENT_DAILY_LINES_SQL),
    ("product_popularity", S.PRODUCT_POPULARITY_SQL),
    ("shopper_reorder_profile", S.SHOPPER_REORDER_PROFILE_SQL),
    ("sampled_order_lines", S.SAMPLED_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


def test_sample_share(spark, request):
    d = request.getfixturevalue("sf001").replace("sf0.01", "sf0.1")
    orders = P.sampled_order_lines(spark, d).select("order_id").distinct().count()
    total = spark.read.parquet(f"{d}/order_lines.parquet").select("order_id").distinct().count()
    assert abs(orders / total - 0.01) < 0.001


def test_top_products_bounds(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").filter(F.col("product_id").isNotNull())
    total = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in P.approx_top_products(spark, sf001).collect()}
    for p, c in exact.items():
        if c >= 0.01 * total:
            assert p in got
        if c < 0.009 * total:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.001 * total


def _check_distinct(est, exact):
    assert set(est) == set(exact)
    for k, e in exact.items():
        if e < 100:
            assert est[k] == e, (k, est[k], e)
        else:
            assert abs(est[k] - e) <= 0.05 * e


def test_distinct_shoppers_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = dict(con.execute(
        "SELECT l.product_id, count(DISTINCT h.shopper_id) FROM order_lines l "
        "JOIN purchases h ON l.order_id = h.order_id WHERE l.product_id IS NOT NULL GROUP BY 1").fetchall())
    est = {r.product_id: r.shoppers for r in P.approx_distinct_shoppers_per_product(spark, sf001).collect()}
    _check_distinct(est, exact)


def test_distinct_posters_within_bounds(spark, sf001):
    from contrail.plans.feedback_sql import CREATED_DAY

    con = duck(sf001)
    exact = {(a, d.isoformat() if d else None): n for a, d, n in con.execute(
        f"SELECT airline, {CREATED_DAY} AS day, count(DISTINCT name) FROM tweets WHERE name IS NOT NULL GROUP BY 1, 2"
    ).fetchall()}
    est = {(r.airline, r.day.isoformat() if r.day else None): r.posters
           for r in feedback.approx_distinct_posters(spark, sf001).collect()}
    _check_distinct(est, exact)


def test_length_quantiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    lengths = {}
    for a, n in con.execute("SELECT airline, length(text) FROM tweets WHERE text IS NOT NULL").fetchall():
        lengths.setdefault(a, []).append(n)
    for r in feedback.approx_post_length_quantiles(spark, sf001).collect():
        vals = sorted(lengths[r.airline])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.airline, q, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_loads_write_tables(spark, odd_dir, tmp_path):
    heads = P.load_purchases(spark, odd_dir, str(tmp_path / "purchases"))
    assert heads.count() == heads.select("order_id").distinct().count()
    assert heads.count() == spark.read.parquet(f"{odd_dir}/purchases.parquet").select("order_id").distinct().count()
    with pytest.raises(Exception):
        P.load_purchases(spark, odd_dir, str(tmp_path / "purchases"))
    checked = P.load_order_lines(spark, odd_dir, str(tmp_path / "lines"))
    clean = spark.read.parquet(str(tmp_path / "lines" / "status=ok"))
    bad = spark.read.parquet(str(tmp_path / "lines" / "status=bad"))
    assert clean.count() + bad.count() == checked.count() == P.order_lines_validate(spark, odd_dir).count()
    assert clean.filter("reason IS NOT NULL").count() == 0 and bad.filter("reason IS NULL").count() == 0
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"null_product", "unknown_product", "no_header"}


def _daily(spark, lines, first=dt.date(2026, 1, 5)):
    """Made-up daily lines by department: lists of counts from ``first`` on; days that count 0 have no row."""
    rows = [(d, first + dt.timedelta(i), n) for d, counts in lines.items() for i, n in enumerate(counts) if n]
    return spark.createDataFrame(rows, "department string, day date, n long"), first, first + dt.timedelta(len(next(iter(lines.values()))) - 1)


def test_demand_forecast_continues_levels_and_weeks(spark):
    week = [10, 0, 30, 40, 50, 60, 90]
    tested, ahead = P.department_demand_forecast(*_daily(spark, {
        "flat": [8] * 45, "weekly": (week * 7)[:45], "new": [0] * 31 + [5] * 14, "gone": [3, 4] + [0] * 43}))
    found = {}
    for r in tested.orderBy("day").collect():
        found.setdefault(r.department, []).append((r.forecast, r.actual))
    assert set(found) == {"flat", "weekly", "gone"} and all(len(rows) == 14 for rows in found.values())
    assert all(f == pytest.approx(a) for d in ("flat", "weekly") for f, a in found[d])
    assert all(0 <= f < 1 and a == 0 for f, a in found["gone"])
    weekly = [r.forecast for r in ahead.filter("department = 'weekly'").orderBy("day").collect()]
    assert weekly == pytest.approx((week * 9)[45:59])


def test_demand_forecast_of_short_histories(spark):
    for n_days in (3, 14, 17):
        tested, ahead = P.department_demand_forecast(*_daily(spark, {"flat": [6] * n_days}))
        assert [r.forecast for r in tested.collect()] == pytest.approx([6] * (14 if n_days > 14 else 0))
        assert [r.forecast for r in ahead.collect()] == pytest.approx([6] * 14)


def test_demand_forecast_is_better_than_last_week_again(spark, sf001):
    rows = P.department_demand_forecast_job(spark, sf001).collect()
    n = {(r.department, r.day): r.lines for r in P.department_daily_lines(spark, sf001).collect()}
    last = duck(sf001).execute("SELECT CAST(max(placed_at) AS DATE) FROM purchases").fetchone()[0]
    assert {r.day for r in rows} == {last - dt.timedelta(i) for i in range(14)}
    assert all(r.forecast >= 0 and r.actual == n.get((r.department, r.day), 0) for r in rows)
    again = lambda r: n.get((r.department, r.day - dt.timedelta(14)), 0)
    errors = sum(abs(r.forecast - r.actual) for r in rows), sum(abs(again(r) - r.actual) for r in rows)
    print("absolute errors, forecast and last weeks again:", errors)
    assert errors[0] < errors[1]


def test_lines_without_a_product_match_nothing(spark, tmp_path):
    # Made-up orders whose ids are product ids too.
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write("order_lines", [(7, None, 1, 0), (7, 7, 2, 0), (7, 8, 3, 0), (9, 7, 1, 0)],
          "order_id long, product_id long, add_to_cart_order int, reordered int")
    write("products", [(7, "tea", "a", "d"), (7, "tea", "a", "d"), (None, "x", "a", "d")],
          "product_id long, product_name string, aisle string, department string")
    write("purchases", [(7, 1, 1, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), None)],
          "order_id long, shopper_id long, order_number int, placed_at timestamp, logged_at timestamp, days_since_prior double")
    found = {(r.order_id, r.product_id): r.reason for r in P.order_lines_validate(spark, str(tmp_path)).collect()}
    assert found == {(7, None): "null_product", (7, 7): None, (7, 8): "unknown_product", (9, 7): "no_header"}


def test_partitions_of_lines_stay_small_however_well_they_compress(spark):
    lines = spark.range(12_000_000).select(F.col("id").alias("order_id"), F.lit(1).alias("add_to_cart_order"))
    sizes = O.distinct_lines(lines).groupBy(F.spark_partition_id()).count()
    assert sizes.agg(F.max("count")).first()[0] < 1.2 * O.PART_ROWS


def test_departments_are_found_without_sorting_lines_by_product(spark, sf0001):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large catalogue
    try:
        plan = P.department_daily_lines(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "SortMergeJoin [order_id" in plan and "SortMergeJoin [product_id" not in plan
