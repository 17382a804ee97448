"""Physical plans: no row-at-a-time Python, filters and column pruning at the scan, one shuffle of order lines."""

import pytest

from contrail.plans import baskets, feedback, gold, orders, text


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    feedback.airline_ratings, feedback.daily_best_worst_airline, feedback.top_posters, feedback.hashtag_counts,
    text.airline_vocabulary, text.doc_term_counts, text.hashed_term_counts, orders.product_popularity, orders.shopper_reorder_profile,
    orders.order_lines_validate, gold.gold_class_metrics, baskets.order_baskets,
], ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("fn", [orders.product_popularity, feedback.top_posters], ids=lambda f: f.__name__)
def test_distinct_counts_do_not_multiply_rows(spark, sf001, fn):
    assert "Expand" not in _plan(fn(spark, sf001))


def test_scan_reads_only_used_columns_and_pushes_filters(spark, sf001):
    df = feedback.airline_ratings(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(text)]" in plan
    assert "ReadSchema: struct<airline_sentiment:string,airline:string,text:string>" in plan


def test_order_lines_shuffled_once_before_the_header_join(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(orders.shopper_reorder_profile(spark, sf001))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange per input by order id, then one by shopper.
    assert plan.count("Exchange hashpartitioning(order_id") == 2
    assert plan.count("Exchange hashpartitioning(shopper_id") == 1
