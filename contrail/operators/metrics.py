"""Multiclass metrics from a table of (true label, predicted label) pairs.

Rows are counted once into a confusion table, whose size is the number of
label pairs, not the number of rows; every other metric is derived from
that small table. For class ``c``: ``tp`` rows with both labels ``c``,
``support`` rows whose true label is ``c``, ``predicted`` rows predicted
``c`` and ``N`` all rows. Classes are the true labels only; a label that
is only ever predicted gets no row but counts in ``N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, true_col: str, pred_col: str) -> DataFrame:
    """Counts per (true_label, predicted_label) pair that occurs."""
    return df.groupBy(F.col(true_col).alias("true_label"), F.col(pred_col).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("n")
    )


def class_metrics(cm: DataFrame) -> DataFrame:
    """Per true class: tp, support, predicted, precision, recall, fpr and f1.

    precision is 0 when nothing is predicted ``c``; fpr is null when ``c``
    is the only true class (N = support); f1 is ``2 tp / (p + s)``.
    """
    total = cm.agg(F.sum("n")).scalar()
    support = cm.groupBy(F.col("true_label").alias("label")).agg(F.sum("n").alias("support"))
    predicted = cm.groupBy(F.col("predicted_label").alias("label")).agg(F.sum("n").alias("predicted"))
    tp = cm.filter(F.col("true_label") == F.col("predicted_label")).select(
        F.col("true_label").alias("label"), F.col("n").alias("tp")
    )
    m = support.join(tp, "label", "left").join(predicted, "label", "left")
    m = m.select(
        "label",
        F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
        F.col("support").cast("long").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
    )
    return m.select(
        "label",
        "tp",
        "support",
        "predicted",
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0)).alias("precision"),
        (F.col("tp") / F.col("support")).alias("recall"),
        F.when(total - F.col("support") > 0, (F.col("predicted") - F.col("tp")) / (total - F.col("support"))).alias(
            "fpr"
        ),
        F.when(F.col("tp") > 0, 2 * F.col("tp") / (F.col("predicted") + F.col("support"))).otherwise(
            F.lit(0.0)
        ).alias("f1"),
    )


def weighted_metrics(classes: DataFrame) -> DataFrame:
    """Support-weighted precision, recall, F1 and fpr over the true classes (one row).

    ``N`` is the total over all rows, so rows predicted with a label that is
    never true still count; weighted fpr is null when any class fpr is null.
    """
    n = F.sum("support")
    return classes.agg(
        (F.sum(F.col("precision") * F.col("support")) / n).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("support")) / n).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("support")) / n).alias("weighted_f1"),
        F.when(F.count("fpr") == F.count(F.lit(1)), F.sum(F.col("fpr") * F.col("support")) / n).alias("weighted_fpr"),
    )


def accuracy(cm: DataFrame) -> DataFrame:
    """One row: n, correct and accuracy (null when n is 0)."""
    return cm.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("correct"),
    ).withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")))


def metric_rows(cm: DataFrame, zero_on_empty: bool = True) -> DataFrame:
    """All metrics in long form: ``(metric, true_label, predicted_label, value)``.

    'matrix' rows carry a label pair; per-class rows carry the class in
    ``true_label``; 'accuracy' and the weighted metrics carry no labels.
    With ``zero_on_empty`` a false-positive rate with a zero denominator
    (a single true class) is reported as 0 rather than null.
    """
    classes = class_metrics(cm)
    if zero_on_empty:
        classes = classes.withColumn("fpr", F.coalesce("fpr", F.lit(0.0)))
    none = F.lit(None).cast("string")
    matrix = cm.select(F.lit("matrix").alias("metric"), F.col("true_label").cast("string"),
                       F.col("predicted_label").cast("string"), F.col("n").cast("double").alias("value"))
    acc = accuracy(cm).select(F.lit("accuracy").alias("metric"), none.alias("true_label"),
                              none.alias("predicted_label"), F.col("accuracy").alias("value"))
    per_class = classes.select(
        F.col("label").cast("string").alias("true_label"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                           for m in ("precision", "recall", "fpr", "f1")])).alias("mv"),
    ).select(F.col("mv.metric").alias("metric"), "true_label", none.alias("predicted_label"), F.col("mv.value").alias("value"))
    w = weighted_metrics(classes)
    weighted = w.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                           for m in ("weighted_precision", "weighted_recall", "weighted_f1", "weighted_fpr")])).alias("mv")
    ).select(F.col("mv.metric").alias("metric"), none.alias("true_label"), none.alias("predicted_label"),
             F.col("mv.value").alias("value"))
    return matrix.unionByName(acc).unionByName(per_class).unionByName(weighted)


def roc_auc(df: DataFrame, score_col: str, positive_col: str) -> float | None:
    """Area under the ROC curve of ``score_col`` for the boolean ``positive_col``.

    Uses Spark's exact evaluator (no binning): scores are combined per
    distinct value and swept in a distributed sort, so tied scores count one
    half. Returns None when either class is empty.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    counts = df.agg(
        F.sum(F.col(positive_col).cast("long")).alias("p"), F.sum((~F.col(positive_col)).cast("long")).alias("q")
    ).first()
    if not counts["p"] or not counts["q"]:
        return None
    scored = df.select(F.col(score_col).cast("double").alias("score"), F.col(positive_col).cast("double").alias("label"))
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored))
