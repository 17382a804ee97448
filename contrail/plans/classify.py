"""Sentiment classification of post text: label numbering, splits, tuning, predictions and evaluation.

The class is ``airline_sentiment`` exactly as stored (so 'Positive' and
'positive' are different classes); rows with null text or a null class are
left out. Features are hashed counts of the classifiers' word tokens
without English stop words.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators import classify as C
from contrail.operators import metrics as M
from contrail.operators import ratings as R
from contrail.operators.orders import hash_fraction
from contrail.session import checkpointed, run_dir
from contrail.sources.tables import tweets

COMPLAINT = "negative"
CALIBRATION_BINS = 4096
LOGISTIC_TRAIN = 0.8
TREE_TRAIN = 0.7


def labelled_posts(df: DataFrame, label_col: str = "airline_sentiment") -> DataFrame:
    """Posts with text and a class, with their classifier tokens."""
    return C.with_tokens(R.with_text(df).filter(F.col(label_col).isNotNull()))


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_posts(tweets(spark, tables_dir).select("tweet_id", "airline_sentiment", "text"))


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classes numbered by descending frequency (ties by class), as the classifiers encode them."""
    rows = R.with_text(tweets(spark, tables_dir)).filter(F.col("airline_sentiment").isNotNull())
    counts = rows.groupBy("airline_sentiment").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc("airline_sentiment"))
    return counts.select("airline_sentiment", "n", (F.row_number().over(w) - 1).cast("int").alias("label"))


def train_test_split(spark: SparkSession, tables_dir: str, train_fraction: float = LOGISTIC_TRAIN) -> DataFrame:
    """Each post id with text on the 'train' or 'test' side, repeatably, about 80/20."""
    ids = R.with_text(tweets(spark, tables_dir)).select("tweet_id").distinct()
    return C.hash_split(ids, "tweet_id", train_fraction).select("tweet_id", "split")


def _split(spark: SparkSession, tables_dir: str, fraction: float):
    data = C.hash_split(_labelled(spark, tables_dir), "tweet_id", fraction)
    return data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")


def logistic_cv_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated margin AUC of each (features, regularisation) setting, and the winner."""
    train, _ = _split(spark, tables_dir, LOGISTIC_TRAIN)
    return C.tune_logistic(train, "tweet_id").scores


def tree_cv_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated weighted F1 of each tree feature count, and the winner."""
    train, _ = _split(spark, tables_dir, TREE_TRAIN)
    return C.tune_tree(train, "tweet_id").scores


def logistic_sentiment_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One linear model (1000 features, L2 0.01) fitted on training posts; classes of held-out posts."""
    train, test = _split(spark, tables_dir, LOGISTIC_TRAIN)
    _, _, pipe = C.logistic_estimator(num_features=1000, reg_param=0.01)
    tuned = C.fit_single(train, pipe)
    return C.predict(tuned, test, with_probability=True)


def tree_sentiment_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decision tree (1000 features, depth 5, 32 bins) fitted on training posts; held-out classes."""
    train, test = _split(spark, tables_dir, TREE_TRAIN)
    _, _, pipe = C.tree_estimator(num_features=1000)
    return C.predict(C.fit_single(train, pipe), test)


def evaluate(tuned: C.TunedModel, test: DataFrame) -> DataFrame:
    """Held-out metrics in long form (matrix, accuracy, per-class and weighted)."""
    pred = C.predict(tuned, test, keep=())
    cm = checkpointed(M.confusion(pred, "true_label", "predicted_label"))
    return M.metric_rows(cm)


def tuned_report(posts: DataFrame, model: str = "logistic", train_fraction: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Tune, refit and evaluate a 'logistic' or 'tree' classifier: its held-out metrics and the score of each setting."""
    tune, fraction = {"logistic": (C.tune_logistic, LOGISTIC_TRAIN), "tree": (C.tune_tree, TREE_TRAIN)}[model]
    data = C.hash_split(labelled_posts(posts), "tweet_id", train_fraction or fraction)
    tuned = tune(data.filter(F.col("split") == "train"), "tweet_id")
    return evaluate(tuned, data.filter(F.col("split") == "test")), tuned.scores


def sentiment_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear classifier's tuned held-out evaluation over the collected posts."""
    return tuned_report(tweets(spark, tables_dir).select("tweet_id", "airline_sentiment", "text"), "logistic")[0]


def sentiment_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision tree's tuned held-out evaluation over the collected posts."""
    return tuned_report(tweets(spark, tables_dir).select("tweet_id", "airline_sentiment", "text"), "tree")[0]


def score_exported_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the linear model on all collected posts and predict every good exported record with text."""
    from contrail.plans.ingest import checked_exports
    from contrail.sources.tables import tweet_exports

    _, _, pipe = C.logistic_estimator(num_features=1000, reg_param=0.01)
    tuned = C.fit_single(_labelled(spark, tables_dir), pipe)
    recs = checked_exports(tweet_exports(spark, tables_dir))
    recs = recs.filter((F.col("status") == "ok") & F.col("text").isNotNull())
    recs = C.with_tokens(recs.select("export_id", "record_no", "tweet_id", "text"))
    return C.predict(tuned, recs, keep=("export_id", "record_no", "tweet_id"), label_col=None, with_probability=True)


def calibrated(rows: DataFrame, held: DataFrame, score: str = "raw", outcome: str = "is_negative") -> DataFrame:
    """``rows`` with ``calibrated``: the chance of ``outcome`` by score, a non-decreasing function fitted on ``held``.

    The fit sees one weighted point for each of 4,096 ranges of the score, however many
    rows there are. Without rows to fit on, the score stays as it is.
    """
    points = held.groupBy(F.floor(F.col(score) * CALIBRATION_BINS).alias("bin")).agg(
        F.avg(score).alias(score), F.avg(F.col(outcome).cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    points = checkpointed(points)
    if points.isEmpty():
        return rows.withColumn("calibrated", F.col(score))
    model = IsotonicRegression(featuresCol=score, labelCol="label", weightCol="weight", predictionCol="calibrated").fit(points)
    return model.transform(rows)


def reliability(rows: DataFrame, outcome: str = "is_negative") -> DataFrame:
    """Per tenth of the scale, before and after calibration: rows, mean probability and share of ``outcome``."""
    long = rows.select(F.col(outcome).cast("double").alias("outcome"), F.inline(F.array(*[
        F.struct(F.lit(stage).alias("stage"), F.col(c).alias("p")) for stage, c in (("before", "raw"), ("after", "calibrated"))])))
    tenth = F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("tenth")
    return long.groupBy("stage", tenth).agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_probability"), F.avg("outcome").alias("share"))


def complaint_probabilities(posts: DataFrame) -> DataFrame:
    """Chance that a post is a complaint, before and after calibration, for a held-out fifth of the labelled ``posts``.

    Three fifths of the posts train the linear model and one fifth calibrates it.
    """
    parts = F.when(hash_fraction("tweet_id", C.SPLIT_SALT) < 0.6, "train").when(hash_fraction("tweet_id", C.SPLIT_SALT) < 0.8, "calibrate")
    data = labelled_posts(posts).withColumn("part", parts.otherwise("test")).withColumn("is_negative", F.col("airline_sentiment") == COMPLAINT)
    train = data.filter("part = 'train'")
    if train.isEmpty():
        return posts.sparkSession.createDataFrame([], "tweet_id bigint, is_negative boolean, raw double, calibrated double")
    tuned = C.fit_single(train, C.logistic_estimator(num_features=1000, reg_param=0.01)[2])
    chance = vector_to_array("probability")[tuned.labels.index(COMPLAINT)] if COMPLAINT in tuned.labels else F.lit(0.0)
    scored = checkpointed(tuned.model.transform(data.filter("part <> 'train'")).select("tweet_id", "part", "is_negative", chance.alias("raw")))
    found = calibrated(scored.filter("part = 'test'"), scored.filter("part = 'calibrate'"))
    return found.select("tweet_id", "is_negative", "raw", "calibrated")


def calibrated_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of a complaint that hold at face value, for the held-out posts.

    A reliability table is written beside, to a ``complaint-reliability`` folder under the shared folder.
    """
    found = checkpointed(complaint_probabilities(tweets(spark, tables_dir).select("tweet_id", "airline_sentiment", "text")))
    reliability(found).write.parquet(run_dir(spark, "complaint-reliability"))
    return found
