"""Agreement of the crowd sentiment labels with the expert (gold) labels on audited posts.

The gold label is the truth and the crowd label the prediction; both are
compared exactly as stored (case, spaces and line breaks matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.sentiment import is_label
from contrail.operators import metrics as M
from contrail.sources.tables import tweets


def _audited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tweets(spark, tables_dir).filter(
        F.col("airline_sentiment_gold").isNotNull() & F.col("airline_sentiment").isNotNull()
    )


def _cm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.confusion(_audited(spark, tables_dir), "airline_sentiment_gold", "airline_sentiment")


def gold_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per (gold label, crowd label) pair on the audited posts."""
    return _cm(spark, tables_dir)


def gold_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of audited posts whose crowd label equals the gold label."""
    return M.accuracy(_cm(spark, tables_dir))


def gold_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gold class: tp, support, predicted, precision, recall, fpr and F1 of the crowd labels."""
    return M.class_metrics(_cm(spark, tables_dir))


def gold_weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support-weighted precision, recall, F1 and fpr of the crowd labels."""
    return M.weighted_metrics(M.class_metrics(_cm(spark, tables_dir)))


def confidence_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well crowd confidence ranks truly negative posts first: ROC AUC against gold.

    The score is the confidence when the crowd said negative, else one minus
    it; a post is positive when its gold label is exactly 'negative'.
    """
    t = tweets(spark, tables_dir).filter(
        F.col("airline_sentiment_gold").isNotNull()
        & F.col("airline_sentiment").isNotNull()
        & F.col("airline_sentiment_confidence").isNotNull()
    )
    conf = F.col("airline_sentiment_confidence")
    t = t.select(
        F.when(is_label("airline_sentiment", "negative"), conf).otherwise(1 - conf).alias("score"),
        (F.col("airline_sentiment_gold") == "negative").alias("positive"),
    ).persist()
    counts = t.agg(
        F.sum(F.col("positive").cast("long")).alias("p"), F.sum((~F.col("positive")).cast("long")).alias("q")
    ).first()
    auc = M.roc_auc(t, "score", "positive")
    t.unpersist()
    return spark.createDataFrame(
        [(int(counts["p"] or 0), int(counts["q"] or 0), auc)], "positives bigint, negatives bigint, auc double"
    )


def airline_gold_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline: audited rows, agreement with gold and the most common confusion."""
    a = _audited(spark, tables_dir).select(
        "airline", F.col("airline_sentiment_gold").alias("t"), F.col("airline_sentiment").alias("p")
    )
    pairs = a.groupBy("airline", "t", "p").agg(F.count(F.lit(1)).alias("n"))
    per_airline = pairs.groupBy("airline").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("t") == F.col("p"), F.col("n")).otherwise(0)).alias("_ok")
    )
    w = Window.partitionBy("airline").orderBy(F.desc("n"), F.asc("t"), F.asc("p"))
    top = (
        pairs.filter(F.col("t") != F.col("p"))
        .withColumn("_r", F.row_number().over(w))
        .filter(F.col("_r") == 1)
        .select("airline", F.concat_ws("->", "t", "p").alias("top_confusion"), F.col("n").alias("confusion_n"))
    )
    j = per_airline.join(top, per_airline["airline"].eqNullSafe(top["airline"]), "left").select(
        per_airline["airline"], per_airline["n"], per_airline["_ok"], "top_confusion", "confusion_n"
    )
    return j.select(
        "airline",
        F.col("n").cast("long").alias("n"),
        (F.col("_ok") / F.col("n")).alias("accuracy"),
        "top_confusion",
        F.coalesce("confusion_n", F.lit(0)).cast("long").alias("confusion_n"),
    )


def negative_reason_gold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expert complaint reason: precision, recall, fpr and F1 of the crowd's reason.

    Rows are audited posts where both ``negativereason_gold`` and
    ``negativereason`` are set, compared exactly as stored.
    """
    t = tweets(spark, tables_dir).filter(
        F.col("negativereason_gold").isNotNull() & F.col("negativereason").isNotNull())
    return M.class_metrics(M.confusion(t, "negativereason_gold", "negativereason"))
