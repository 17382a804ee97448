"""Tokens, vocabularies and term statistics of the posts.

Two tokenizers exist: the topic models' terms (whitespace split, letters
only, longer than three characters, topic stop list removed) and the
classifiers' word tokens (split outside ``[A-Za-z0-9_]``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.text import english_stop_words, remove_words, topic_terms, word_tokens
from contrail.operators import ratings as R
from contrail.operators import term_groups as TG
from contrail.operators import terms as TM
from contrail.operators.baskets import min_count
from contrail.plans.feedback import extreme_picks
from contrail.session import checkpointed
from contrail.sources.tables import tweets


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.with_text(tweets(spark, tables_dir))


def _airline_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _posts(spark, tables_dir)
        .filter(F.col("airline").isNotNull())
        .select("airline", "tweet_id", topic_terms("text").alias("terms"))
    )


def tweet_topic_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's topic terms, in text order with repeats."""
    return _posts(spark, tables_dir).select("tweet_id", topic_terms("text").alias("terms"))


def tweet_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's classifier tokens, no stop words removed."""
    return _posts(spark, tables_dir).select("tweet_id", word_tokens("text").alias("tokens"))


def tweet_word_tokens_stopped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier tokens without Spark's standard English stop words, order and repeats kept."""
    stops = english_stop_words()
    return _posts(spark, tables_dir).select("tweet_id", remove_words(word_tokens("text"), stops).alias("tokens"))


def corpus_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic term over all posts: occurrences and posts using it."""
    docs = _posts(spark, tables_dir).select(topic_terms("text").alias("terms"))
    return TM.term_counts(docs).select("term", "term_count", "doc_count")


def airline_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline, topic terms numbered from 0 by descending count (ties by term)."""
    vocab = TM.vocabulary(_airline_docs(spark, tables_dir), group_cols="airline")
    return vocab.select("airline", "term", "term_count", "term_id")


def doc_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse (airline, post, term id) counts with ids from the airline's vocabulary."""
    docs = _airline_docs(spark, tables_dir)
    vocab = TM.vocabulary(docs, group_cols="airline")
    return TM.doc_term_counts(docs, vocab, "tweet_id", group_cols="airline")


def extreme_airline_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the best and worst airline (substring match), with their topic terms."""
    picks = extreme_picks(spark, tables_dir)
    posts = _posts(spark, tables_dir).select("tweet_id", "airline", "text")
    chosen = R.rows_of_groups(posts, picks, "airline")
    return chosen.select("role", "chosen", "tweet_id", topic_terms("text").alias("terms"))


def best_worst_topic_terms_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic models' input for the best and worst airline: each role's vocabulary."""
    vocab = TM.vocabulary(extreme_airline_docs(spark, tables_dir), group_cols="role")
    return vocab.select("role", "term", "term_count", "doc_count", "term_id")


def top_terms_per_sentiment(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent topic terms of each sentiment label as stored."""
    docs = (
        _posts(spark, tables_dir)
        .filter(F.col("airline_sentiment").isNotNull())
        .select("airline_sentiment", topic_terms("text").alias("terms"))
    )
    counts = TM.term_counts(docs, group_cols="airline_sentiment")
    return TM.top_terms(counts, "airline_sentiment", k).select("airline_sentiment", "rank", "term", "term_count")


def hashed_term_counts(spark: SparkSession, tables_dir: str, num_buckets: int = 1000) -> DataFrame:
    """The classifiers' hashed features as rows: token counts per (post id, bucket)."""
    docs = _posts(spark, tables_dir).select("tweet_id", word_tokens("text").alias("tokens"))
    return TM.hashed_counts(docs, "tweet_id", "tokens", num_buckets).select("tweet_id", "bucket", "count")


def approx_frequent_terms(spark: SparkSession, tables_dir: str, min_share: float = 0.001) -> DataFrame:
    """Topic terms making up at least ``min_share`` of all term occurrences, with counts.

    Counting is exact: a partial aggregation per term ships one record per
    term and task, which is as cheap as a sketch here and has no error. The
    grand total is a scalar subquery of the same plan.
    """
    counts = corpus_term_counts(spark, tables_dir).select("term", "term_count")
    total = counts.agg(F.sum("term_count")).scalar()
    out = counts.filter(F.col("term_count") >= F.lit(min_share) * total)
    return out.select("term", F.col("term_count").alias("est_count"))


def airline_distinctive_terms(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` topic terms that set each airline's posts apart from all others', by log-likelihood ratio.

    A term stands out if its share of the airline's terms exceeds its share of all other airlines'.
    """
    counts = checkpointed(TM.term_counts(_airline_docs(spark, tables_dir), group_cols="airline"))
    sums = lambda *by: counts.groupBy(*by).agg(F.sum("term_count").alias("sum"))
    everything = counts.agg(F.sum("term_count")).scalar()
    rows = counts.join(sums("term").withColumnRenamed("sum", "everywhere"), "term").join(
        sums("airline").withColumnRenamed("sum", "own"), "airline").withColumn("others", everything - F.col("own"))
    a, b = F.col("term_count").cast("double"), (F.col("everywhere") - F.col("term_count")).cast("double")
    own, others = F.col("own"), F.col("others")
    expected = lambda size: size * (a + b) / (own + others)
    part = lambda seen, size: F.when(seen > 0, seen * F.log(seen / expected(size))).otherwise(0.0)
    rows = rows.filter(a * others > b * own).select(
        "airline", "term", "term_count", b.cast("long").alias("other_count"), (2 * (part(a, own) + part(b, others))).alias("score"))
    rank = F.row_number().over(Window.partitionBy("airline").orderBy(F.desc("score"), F.asc("term"))).cast("int")
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "airline", "rank", "term", "term_count", "other_count", "score")


def sentiment_term_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.005, min_confidence: float = 0.3) -> DataFrame:
    """Topic terms, alone or in pairs, that signal a sentiment class, with confidence and lift.

    Only terms that reach the support by themselves can do so in a pair.
    There are at most as many of them as ``1 / min_support`` times the mean number of terms of a post.
    """
    posts = _posts(spark, tables_dir).filter(F.col("airline_sentiment").isNotNull())
    posts = checkpointed(posts.select("airline_sentiment", F.array_sort(F.array_distinct(topic_terms("text"))).alias("terms")))
    classes = posts.groupBy("airline_sentiment").agg(F.count(F.lit(1)).alias("in_class"))
    n = posts.count()
    least = min_count(min_support, n)

    def rules(antecedents: DataFrame) -> DataFrame:
        counts = antecedents.groupBy("terms", "airline_sentiment").agg(F.count(F.lit(1)).alias("n_class"))
        counts = counts.withColumn("n_posts", F.sum("n_class").over(Window.partitionBy("terms")))
        return counts.filter(F.col("n_class") >= least)

    single = checkpointed(rules(posts.select("airline_sentiment", F.explode(F.transform("terms", lambda t: F.array(t))).alias("terms"))))
    common = [r[0] for r in single.select(F.col("terms")[0]).distinct().collect()]
    left = posts.withColumn("terms", F.filter("terms", lambda t: t.isin(common)))
    # One term at a time, so that a long post's pairs are never held at once.
    firsts = left.select("airline_sentiment", "terms", F.posexplode("terms").alias("place", "term"))
    pairs = F.transform(F.slice("terms", F.col("place") + 2, F.size("terms")), lambda u: F.array("term", u))
    found = single.unionByName(rules(firsts.select("airline_sentiment", F.explode(pairs).alias("terms"))))
    confidence = F.col("n_class") / F.col("n_posts")
    return found.filter(confidence >= min_confidence).join(classes, "airline_sentiment").select(
        "terms", "airline_sentiment", "n_posts", "n_class", confidence.alias("confidence"),
        (confidence / (F.col("in_class") / F.lit(n))).alias("lift"))


def term_groups(spark: SparkSession, tables_dir: str, min_support: float = 0.005) -> DataFrame:
    """Topic terms grouped by how often posts use them together, to see the themes of the feedback without a topic model."""
    return TG.term_groups(_posts(spark, tables_dir), topic_terms("text"), min_support)
