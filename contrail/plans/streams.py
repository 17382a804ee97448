"""The streaming jobs run over a table folder, each in a fresh run folder under the shared folder.

Each function starts its job on ``tables_dir`` (the table's files are the
stream's input), lets it process everything available, and returns the
job's result table as written to the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import classify as C
from contrail.plans.classify import labelled_posts
from contrail.plans.ingest import checked_exports
from contrail.session import checkpointed, run_dir
from contrail.sources.tables import tweet_exports
from contrail.streaming import jobs as J


def _folders(spark: SparkSession, name: str):
    base = run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_tweet_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts with text and a parsable creation time, with the creation time in UTC."""
    out, ck = _folders(spark, "tweet-ingest")
    J.tweet_ingest(spark, tables_dir, out, ck)
    return J.read_curated(spark, out)


def stream_export_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every export file picked up by the stream, with its status."""
    out, ck = _folders(spark, "export-ingest")
    J.export_ingest(spark, tables_dir, out, ck)
    return J.read_export_records(spark, out)


def stream_airline_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean sentiment score per airline over the stream of posts."""
    out, ck = _folders(spark, "airline-ratings")
    J.airline_ratings_stream(spark, tables_dir, out, ck)
    return J.read_airline_ratings(spark, out)


def stream_hourly_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sentiment counts per airline by creation time, however late a post arrives."""
    out, ck = _folders(spark, "hourly-sentiment")
    J.hourly_sentiment_stream(spark, tables_dir, out, ck)
    return J.read_hourly_sentiment(spark, out).select(
        "airline", "window_start", "n", "negatives", "positives", "negative_share")


def stream_late_post_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly post counts closed after two hours of lateness, with the number of dropped late posts."""
    out, ck = _folders(spark, "late-post-drops")
    J.late_post_drops_stream(spark, tables_dir, out, ck)
    return J.read_late_post_hours(spark, out)


def stream_order_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order line once, repeats dropped."""
    out, ck = _folders(spark, "order-lines-dedup")
    J.order_lines_dedup_stream(spark, tables_dir, out, ck)
    return J.read_dedup_lines(spark, out)


def stream_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and shoppers per fifteen-minute placement window, repeated headers counted once."""
    out, ck = _folders(spark, "order-volume")
    J.order_volume_stream(spark, tables_dir, out, ck)
    return J.read_order_volume(spark, out)


def stream_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts of topic terms per airline."""
    out, ck = _folders(spark, "term-counts")
    J.term_counts_stream(spark, tables_dir, out, ck)
    return J.read_term_counts(spark, out)


def stream_dropped_late_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts that a stream accepting two hours of lateness loses."""
    out, ck = _folders(spark, "dropped-late-posts")
    J.dropped_posts_stream(spark, tables_dir, out, ck)
    return J.read_lost_posts(spark, out)


def stream_complaint_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each poster's complaints about an airline as episodes, so that customer care handles one case instead of many posts."""
    out, ck = _folders(spark, "complaint-episodes")
    J.complaint_episodes_stream(spark, tables_dir, out, ck)
    return J.read_complaint_episodes(spark, out)


def stream_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bought item with its order's shopper and time and its product's names, joined from two streams."""
    out, ck = _folders(spark, "order-facts")
    J.order_facts_stream(spark, tables_dir, out, ck)
    return J.read_order_facts(spark, out)


def stream_sentiment_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment of every post as it arrives, by a model fitted once on the exported posts and saved.

    Without exported posts that have a class there is no model and no result.
    """
    out, ck = _folders(spark, "sentiment-scoring")
    records = checked_exports(tweet_exports(spark, tables_dir)).filter("status = 'ok'")
    known = checkpointed(labelled_posts(records.select("airline_sentiment", "text")))
    if not known.isEmpty():
        C.save_model(C.fit_single(known, C.logistic_estimator(num_features=1000, reg_param=0.01)[2]), f"{out}/model")
        J.sentiment_scoring_stream(spark, tables_dir, f"{out}/model", out, ck)
    return J.read_scored_posts(spark, out)
