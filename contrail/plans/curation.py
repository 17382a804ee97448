"""Curated views of the collected posts: duplicate reports and the latest version of each post."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import dedup as D
from contrail.sources.tables import TWEET_COLUMNS, tweets

# Versions of a post are ordered by these columns (nulls lowest); the last one wins.
VERSION_ORDER = ("retweet_count", "airline_sentiment_confidence")


def duplicate_post_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids collected more than once: copies, distinct versions, changed columns, retweet gain."""
    r = D.version_report(tweets(spark, tables_dir), "tweet_id", list(TWEET_COLUMNS), gain_col="retweet")
    return r.select("tweet_id", "copies", "versions", "changed", "retweet_gain")


def tweets_latest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per post id with all fifteen columns: the latest collected version."""
    return D.latest_versions(tweets(spark, tables_dir), "tweet_id", list(VERSION_ORDER), list(TWEET_COLUMNS))


def merge_posts(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Upsert posts into the persistent current-version table at ``table_path``."""
    return D.upsert_latest(spark, updates, table_path, "tweet_id", list(VERSION_ORDER), list(TWEET_COLUMNS))
