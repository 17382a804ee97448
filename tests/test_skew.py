"""Hot keys: one airline, poster, product and shopper carrying a third of the rows give exact results."""

import datetime as dt
import os

import pandas as pd
import pytest

from table_checks import assert_same, duck
from contrail.plans import feedback, feedback_sql, orders, orders_sql, text, text_sql


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Made-up tables for the test: a third of all rows belong to one airline, poster, product and shopper."""
    d = str(tmp_path_factory.mktemp("skewed"))
    n = 3000
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append({
            "tweet_id": i // 2, "airline_sentiment": ["negative", "neutral", "positive", " negative"][i % 4],
            "airline_sentiment_confidence": 0.5 + (i % 5) / 10, "negativereason": None,
            "negativereason_confidence": None, "airline": "Hot Air" if hot else f"Line {i % 7}",
            "airline_sentiment_gold": None, "name": "loud" if hot else f"u{i % 50}", "negativereason_gold": None,
            "retweet_count": i % 3, "text": "delay delay gate crew" if hot else f"seat number{i % 11} lounge",
            "tweet_coord": None, "tweet_created": f"2026-02-0{1 + i % 5} 1{i % 10}:00:00 +0100",
            "tweet_location": None, "user_timezone": None,
        })
    t = pd.DataFrame(rows)
    spark.createDataFrame(t, "tweet_id long, airline_sentiment string, airline_sentiment_confidence double, "
                             "negativereason string, negativereason_confidence double, airline string, "
                             "airline_sentiment_gold string, name string, negativereason_gold string, "
                             "retweet_count int, text string, tweet_coord string, tweet_created string, "
                             "tweet_location string, user_timezone string").write.parquet(os.path.join(d, "tweets.parquet"))
    lines = [(o, 40321 if k == 0 else 100 + (o * 7 + k) % 50, k + 1, (o + k) % 2) for o in range(1500) for k in range(4)]
    spark.createDataFrame(lines, "order_id long, product_id long, add_to_cart_order int, reordered int").write.parquet(
        os.path.join(d, "order_lines.parquet"))
    t0 = dt.datetime(2026, 1, 1)
    heads = [(o, 1 if o % 3 == 0 else 2 + o % 40, 1, t0 + dt.timedelta(minutes=o),
              t0 + dt.timedelta(minutes=o, seconds=30), None) for o in range(1500)]
    spark.createDataFrame(heads, "order_id long, shopper_id long, order_number int, placed_at timestamp, "
                                 "logged_at timestamp, days_since_prior double").write.parquet(
        os.path.join(d, "purchases.parquet"))
    spark.createDataFrame([(p, f"item {p}", "aisle", "dept") for p in [40321] + list(range(100, 150))],
                          "product_id long, product_name string, aisle string, department string").write.parquet(
        os.path.join(d, "products.parquet"))
    spark.createDataFrame([], "export_id long, file_name string, exported_at timestamp, body string").write.parquet(
        os.path.join(d, "tweet_exports.parquet"))
    return d


@pytest.mark.parametrize("fn,sql", [
    (feedback.airline_ratings, feedback_sql.AIRLINE_RATINGS_SQL),
    (feedback.top_posters, feedback_sql.TOP_POSTERS_SQL),
    (text.airline_vocabulary, text_sql.AIRLINE_VOCABULARY_SQL),
    (orders.product_popularity, orders_sql.PRODUCT_POPULARITY_SQL),
    (orders.shopper_reorder_profile, orders_sql.SHOPPER_REORDER_PROFILE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_hot_keys_exact(spark, skewed_dir, fn, sql):
    assert_same(fn(spark, skewed_dir), duck(skewed_dir), sql)
