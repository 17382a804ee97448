"""Analyses of collected posts: sentiment ratings per airline and related profiles.

Every function reads the ``tweets`` table under ``tables_dir`` and returns a
lazy DataFrame; nothing is collected except the names of the two extreme
airlines, which are single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.sentiment import is_label, sentiment_score
from contrail.functions.text import char_length, hashtags, mentions, word_count
from contrail.functions.timeparse import parse_created, utc_date
from contrail.operators import ratings as R
from contrail.operators import running, shifts
from contrail.operators import terms as TM
from contrail.sources.tables import tweets


def _scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.scored(R.with_text(tweets(spark, tables_dir)))


def tweets_with_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that have text (empty text is kept), projected to the analysed columns."""
    return R.with_text(tweets(spark, tables_dir)).select("tweet_id", "airline", "airline_sentiment", "text")


def sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's sentiment label as a score: positive 5.0, neutral 2.5, negative 1.0, numbers as is."""
    return _scored_posts(spark, tables_dir).select("tweet_id", "airline", "score")


def airline_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sentiment score of every airline value as stored (null is a group)."""
    return R.group_ratings(_scored_posts(spark, tables_dir), "airline").select(
        "airline", "rating", "n_scored", "n_rows"
    )


def best_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airline with the highest mean score (ties to the smaller name)."""
    return R.best_group(airline_ratings(spark, tables_dir), "airline").select("airline", "rating")


def worst_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airline with the lowest mean score; a null mean is never the worst."""
    return R.worst_group(airline_ratings(spark, tables_dir), "airline").select("airline", "rating")


def best_worst_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles 'best' and 'worst' with the airline, its mean and its number of scores."""
    return R.best_and_worst(airline_ratings(spark, tables_dir), "airline").select(
        "role", "airline", "rating", F.col("n_scored").alias("n")
    )


def extreme_picks(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    """The (role, airline) pairs of the best and worst airline: at most two rows reach the driver."""
    return [(r["role"], r["airline"]) for r in best_worst_airline(spark, tables_dir).collect()]


def extreme_airline_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of the best and worst airline, matching airline names by case-sensitive substring."""
    picks = extreme_picks(spark, tables_dir)
    posts = R.with_text(tweets(spark, tables_dir)).select("tweet_id", "airline", "text")
    return R.rows_of_groups(posts, picks, "airline").select("role", "chosen", "tweet_id", "airline", "text")


def airline_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (airline, sentiment label) as stored, with the share of the airline's posts."""
    counts = R.with_text(tweets(spark, tables_dir)).groupBy("airline", "airline_sentiment").agg(
        F.count(F.lit(1)).alias("n")
    )
    return R.with_share(counts, "airline").select("airline", "airline_sentiment", "n", "share")


def negative_reason_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint reasons of each airline's negative posts: counts, shares and mean reason confidence."""
    neg = tweets(spark, tables_dir).filter(F.trim("airline_sentiment") == "negative").filter(
        F.col("airline").isNotNull()
    )
    counts = neg.groupBy("airline", F.col("negativereason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("negativereason_confidence").alias("mean_confidence")
    )
    return R.with_share(counts, "airline").select("airline", "reason", "n", "share", "mean_confidence")


def _dated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _scored_posts(spark, tables_dir)
        .withColumn("created", parse_created("tweet_created"))
        .filter(F.col("created").isNotNull())
        .withColumn("day", utc_date("created"))
    )


def daily_airline_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, scored posts and mean score per airline and UTC creation day."""
    g = R.group_ratings(_dated_posts(spark, tables_dir), ["airline", "day"])
    return g.select("airline", "day", F.col("n_rows").alias("n"), "n_scored", "rating")


def daily_best_worst_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every UTC day, the best and the worst airline by mean score."""
    posts = _dated_posts(spark, tables_dir).filter(F.col("airline").isNotNull())
    g = R.group_ratings(posts, ["day", "airline"])
    return R.best_and_worst_per(g, "day", "airline").select("day", "role", "airline", "rating")


def timezone_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and negative share by the poster's declared time zone."""
    p = _scored_posts(spark, tables_dir)
    return p.groupBy("user_timezone").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("rating"),
        F.avg(is_label("airline_sentiment", "negative").cast("double")).alias("negative_share"),
    )


def top_posters(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` posters with most distinct posts, the carriers they address and their mean score."""
    t = tweets(spark, tables_dir).withColumn(
        "score", F.when(F.col("text").isNotNull(), sentiment_score("airline_sentiment"))
    )
    per_name = t.groupBy("name").agg(
        F.count_distinct("tweet_id").alias("posts"),
        # A set per poster holds carriers only; a second distinct count would triple every row.
        F.size(F.collect_set("airline")).cast("long").alias("airlines"),
        F.avg("score").alias("rating"),
    )
    top = per_name.orderBy(F.desc("posts"), F.asc("name")).limit(k)
    w = Window.orderBy(F.desc("posts"), F.asc("name"))
    return top.select(F.row_number().over(w).alias("rank"), "name", "posts", "airlines", "rating")


def post_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and length profile (code points and words) per airline and sentiment label."""
    p = R.with_text(tweets(spark, tables_dir)).select(
        "airline", "airline_sentiment", char_length("text").alias("chars"), word_count("text").alias("words")
    )
    return p.groupBy("airline", "airline_sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("chars").alias("min_chars"),
        F.max("chars").alias("max_chars"),
        F.avg("chars").alias("mean_chars"),
        F.avg("words").alias("mean_words"),
    )


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses and posts per (airline, hashtag), hashtags lower-cased."""
    tagged = R.with_text(tweets(spark, tables_dir)).select("airline", hashtags("text").alias("terms"))
    counts = TM.term_counts(tagged, group_cols="airline")
    return counts.select("airline", F.col("term").alias("hashtag"), F.col("term_count").alias("uses"),
                         F.col("doc_count").alias("posts"))


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts addressing each account and their mean score."""
    p = _scored_posts(spark, tables_dir).select(
        "score", F.explode(F.array_distinct(mentions("text"))).alias("mention")
    )
    return p.groupBy("mention").agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("rating"))


def approx_distinct_posters(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct posters per airline and UTC creation day (null day when unparsable).

    Each task builds a mergeable HLL sketch per group, so a heavy poster or a
    busy day adds no shuffle volume; lgK 14 gives about 0.8 % relative error.
    """
    t = tweets(spark, tables_dir).filter(F.col("name").isNotNull())
    t = t.select("airline", utc_date(parse_created("tweet_created")).alias("day"), "name")
    return t.groupBy("airline", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_k)).cast("double").alias("posters")
    )


def approx_post_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length (code points) per airline.

    ``percentile_approx`` keeps a bounded summary per group and task; every
    result is an actual length whose rank is within n / ``accuracy``.
    """
    p = R.with_text(tweets(spark, tables_dir)).select("airline", char_length("text").alias("len"))
    g = p.groupBy("airline").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "airline", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def airline_rating_at_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every post, how many scored posts about its airline were created before it, and their mean score.

    Posts created at the same time do not count for each other.
    """
    posts = R.scored(R.with_text(tweets(spark, tables_dir)).filter(F.col("airline").isNotNull()).withColumn(
        "created_utc", parse_created("tweet_created"))).filter(F.col("created_utc").isNotNull())
    posts = posts.select("tweet_id", "airline", "created_utc", "score").withColumn("scored", F.col("score").isNotNull().cast("long"))
    before = running.totals_before(posts, ["airline"], "created_utc", {"score_sum": (F.sum, "score"), "n_before": (F.sum, "scored")})
    return posts.join(before, ["airline", "created_utc"]).select(
        "tweet_id", "airline", "created_utc", "score", F.coalesce("n_before", F.lit(0)).alias("n_before"),
        F.try_divide("score_sum", "n_before").alias("rating_before"))


def sentiment_shift_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods between shifts of each airline's sentiment, by UTC creation day, with their mean scores."""
    posts = _dated_posts(spark, tables_dir).filter(F.col("airline").isNotNull())
    return shifts.level_periods(posts, "airline", "day", "score")
