"""Duplicate reports and the latest-version merge: reference SQL and the merge laws."""

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck, spark_rows
from contrail.plans import curation as P
from contrail.plans import curation_sql as S


@pytest.mark.parametrize("name,sql", [("duplicate_post_report", S.DUPLICATE_POST_REPORT_SQL),
                                      ("tweets_latest_upsert", S.TWEETS_LATEST_UPSERT_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


def test_merge_is_idempotent_and_order_free(spark, odd_dir, tmp_path):
    t = spark.read.parquet(f"{odd_dir}/tweets.parquet")
    want = spark_rows(P.tweets_latest_upsert(spark, odd_dir))
    a = str(tmp_path / "a")
    P.merge_posts(spark, t.filter(F.col("tweet_id") % 2 == 0), a)
    P.merge_posts(spark, t.filter(F.col("tweet_id") % 2 == 1), a)
    assert spark_rows(P.merge_posts(spark, t.sample(fraction=0.3, seed=3), a)) == want
    b = str(tmp_path / "b")
    P.merge_posts(spark, t.orderBy(F.rand(5)), b)
    assert spark_rows(P.merge_posts(spark, t, b)) == want


def test_merge_goes_on_after_an_interrupted_one(spark, odd_dir, tmp_path):
    posts = spark.read.parquet(f"{odd_dir}/tweets.parquet")
    want = spark_rows(P.tweets_latest_upsert(spark, odd_dir))
    table = str(tmp_path / "posts")
    P.merge_posts(spark, posts.filter("tweet_id % 2 = 0"), table)
    # What a merge leaves that stopped before it was recorded.
    posts.limit(3).write.parquet(f"{table}/merge-interrupted")
    assert spark_rows(P.merge_posts(spark, posts.filter("tweet_id % 2 = 1"), table)) == want
