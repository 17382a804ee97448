"""Topics discussed about airlines: per-airline models and the best/worst airline job."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.text import topic_terms
from contrail.operators import ratings as R
from contrail.operators import topics as TP
from contrail.plans.feedback import extreme_picks
from contrail.session import checkpointed, run_dir
from contrail.sources.tables import tweets

K = 10
MAX_ITER = 10
TOP_N = 10

_EMPTY_TOPICS = "airline string, topic int, rank int, term string, weight double"
POST_TOPICS = "tweet_id bigint, airline string, topic int, shares array<double>"


def _airline_docs(posts: DataFrame) -> DataFrame:
    return R.with_text(posts).filter(F.col("airline").isNotNull()).select(
        "airline", topic_terms("text").alias("terms")
    )


def airline_topic_models(posts: DataFrame, k: int = K, max_iter: int = MAX_ITER) -> list[TP.GroupTopics]:
    """One topic model per airline value as stored (exact match)."""
    return TP.fit_groups(_airline_docs(posts), "airline", k=k, max_iter=max_iter, top_n=TOP_N)


def airline_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten topics per airline with each topic's ten heaviest terms and weights."""
    results = airline_topic_models(tweets(spark, tables_dir))
    out = TP.topics_table(results, "airline")
    if out is None:
        return spark.createDataFrame([], _EMPTY_TOPICS)
    return out.select("airline", "topic", "rank", "term", "weight")


def topic_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit of each airline's topic model: documents, tokens, vocabulary, log-likelihood and perplexity.

    ``log_likelihood`` is the training log-likelihood of the airline's tokens
    under its fitted model, ``log_perplexity`` minus that per token and
    ``perplexity`` its exponential.
    """
    results = airline_topic_models(tweets(spark, tables_dir))
    rows = []
    for r in results:
        s = r.stats
        rows.append((r.key, s["documents"], s["tokens"], s["vocabulary"], s["log_likelihood"], s["log_perplexity"],
                     math.exp(s["log_perplexity"])))
    return spark.createDataFrame(
        rows,
        "airline string, documents bigint, tokens bigint, vocabulary bigint, log_likelihood double, "
        "log_perplexity double, perplexity double",
    )


def extreme_airline_topics(posts: DataFrame, picks, k: int = K, max_iter: int = MAX_ITER,
                           exact: bool = False) -> DataFrame:
    """Topics of the best and worst airline's posts.

    A post belongs to an airline if its own airline's name contains the chosen
    one or, with ``exact``, equals it. ``picks`` are the (role, airline) pairs; a role whose documents have no
    terms gets no model and no rows.
    """
    spark = posts.sparkSession
    chosen = R.rows_of_groups(R.with_text(posts).select("airline", "text"), picks, "airline", exact=exact)
    docs = chosen.select("role", topic_terms("text").alias("terms"))
    results = TP.fit_groups(docs, "role", k=k, max_iter=max_iter, top_n=TOP_N)
    out = TP.topics_table(results, "role")
    names = spark.createDataFrame(picks, "role string, airline string") if picks else None
    if out is None or names is None:
        return spark.createDataFrame([], "role string, " + _EMPTY_TOPICS)
    return out.join(F.broadcast(names), "role").select("role", "airline", "topic", "rank", "term", "weight")


def extreme_airline_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten topics each for the best- and worst-rated airline, ten terms per topic."""
    return extreme_airline_topics(tweets(spark, tables_dir), extreme_picks(spark, tables_dir))


def post_topics(posts: DataFrame, k: int = K, max_iter: int = MAX_ITER) -> tuple[DataFrame, DataFrame]:
    """The topics of every post with an airline and a topic term, and the heaviest terms of these topics.

    Each airline has its own model. A post's shares follow from its terms and the
    model's topics, so posts with the same terms get the same shares.
    """
    docs = R.with_text(posts).filter(F.col("airline").isNotNull()).select("tweet_id", "airline", topic_terms("text").alias("terms"))
    docs = checkpointed(docs.filter(F.size("terms") > 0).withColumn("doc", F.monotonically_increasing_id()))
    results = TP.fit_groups(docs, "airline", k=k, max_iter=max_iter, top_n=TOP_N, keep_weights=True)
    if not results:
        spark = posts.sparkSession
        return spark.createDataFrame([], POST_TOPICS), spark.createDataFrame([], _EMPTY_TOPICS)
    weights = reduce(DataFrame.unionByName, [r.weights.withColumn("airline", F.lit(r.key)) for r in results])
    shares = TP.infer_shares(docs, weights, "airline", k)
    topic = (F.array_position("shares", F.array_max("shares")) - 1).cast("int").alias("topic")
    return docs.join(shares, "doc").select("tweet_id", "airline", topic, "shares"), TP.topics_table(results, "airline")


def airline_post_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of its airline's ten topics each post is about, and the share of each.

    The topics' heaviest terms are written beside, to a ``post-topics`` folder under the shared folder.
    """
    posts, terms = post_topics(tweets(spark, tables_dir))
    terms.write.parquet(run_dir(spark, "post-topics"))
    return posts
