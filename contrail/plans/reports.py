"""Text renderings of the job results, as ``(line_no, line)`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_METRIC_NAMES = {"precision": "Precision", "recall": "Recall", "fpr": "False positive rate", "f1": "F1 score"}
_WEIGHTED = [("weighted_precision", "Weighted precision"), ("weighted_recall", "Weighted recall"),
             ("weighted_f1", "Weighted F1 score"), ("weighted_fpr", "Weighted false positive rate")]


def _number(c):
    return F.coalesce(F.format_string("%.6f", F.round(c, 6)), F.lit("null"))


def _numbered(df: DataFrame) -> DataFrame:
    w = Window.orderBy("part", "k1", "k2", "k3")
    return df.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def _tuning_lines(scores: DataFrame) -> DataFrame:
    """One line per setting with its cross-validated score, the best first; the chosen one is marked."""
    names = [c for c in scores.columns if c not in ("mean_metric", "chosen")]
    setting = F.concat_ws(", ", *[F.concat(F.lit(f"{c} = "), F.col(c).cast("string")) for c in names])
    rank = F.row_number().over(Window.orderBy(F.desc("chosen"), F.desc("mean_metric"), *names))
    return scores.select(
        F.lit(5).alias("part"), F.lit("").alias("k1"), F.lit("").alias("k2"), rank.alias("k3"),
        F.concat(F.lit("Setting "), setting, F.lit(": "), _number(F.col("mean_metric")),
                 F.when(F.col("chosen"), F.lit(" (chosen)")).otherwise("")).alias("line"))


def metrics_report(metrics: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Classifier report: confusion counts, accuracy, per-class blocks, weighted metrics, then the settings tried."""
    m = metrics
    head = m.sparkSession.createDataFrame(
        [(0, "", "", 0, "Confusion matrix (true label -> predicted label: count)")], "part int, k1 string, k2 string, k3 int, line string")
    matrix = m.filter(F.col("metric") == "matrix").select(
        F.lit(1).alias("part"), F.col("true_label").alias("k1"), F.col("predicted_label").alias("k2"), F.lit(0).alias("k3"),
        F.format_string("%s -> %s: %d", "true_label", "predicted_label", F.col("value").cast("long")).alias("line"))
    acc = m.filter(F.col("metric") == "accuracy").select(
        F.lit(2).alias("part"), F.lit("").alias("k1"), F.lit("").alias("k2"), F.lit(0).alias("k3"),
        F.concat(F.lit("Accuracy = "), _number(F.col("value"))).alias("line"))
    order = F.create_map(*[x for i, k in enumerate(_METRIC_NAMES) for x in (F.lit(k), F.lit(i))])
    names = F.create_map(*[x for k, v in _METRIC_NAMES.items() for x in (F.lit(k), F.lit(v))])
    per = m.filter(F.col("metric").isin(list(_METRIC_NAMES))).select(
        F.lit(3).alias("part"), F.col("true_label").alias("k1"), F.lit("").alias("k2"), order[F.col("metric")].alias("k3"),
        F.concat(names[F.col("metric")], F.lit("("), F.col("true_label"), F.lit(") = "), _number(F.col("value"))).alias("line"))
    worder = F.create_map(*[x for i, (k, _) in enumerate(_WEIGHTED) for x in (F.lit(k), F.lit(i))])
    wnames = F.create_map(*[x for k, v in _WEIGHTED for x in (F.lit(k), F.lit(v))])
    weighted = m.filter(F.col("metric").startswith("weighted_")).select(
        F.lit(4).alias("part"), F.lit("").alias("k1"), F.lit("").alias("k2"), worder[F.col("metric")].alias("k3"),
        F.concat(wnames[F.col("metric")], F.lit(" = "), _number(F.col("value"))).alias("line"))
    lines = head.unionByName(matrix).unionByName(acc).unionByName(per).unionByName(weighted)
    return _numbered(lines if scores is None else lines.unionByName(_tuning_lines(scores)))


def topics_report(topics: DataFrame) -> DataFrame:
    """Topic report: per role a heading, then per topic a marker, its term<TAB>weight lines and a spacer."""
    heads = topics.select("role", "airline").distinct().select(
        F.col("role").alias("k1"), F.lit(-1).alias("k2"), F.lit(0).alias("k3"),
        F.format_string("Topics of the %s airline: %s", "role", "airline").alias("line"))
    markers = topics.select("role", "topic").distinct().select(
        F.col("role").alias("k1"), F.col("topic").alias("k2"), F.lit(-1).alias("k3"),
        F.format_string("TOPIC %d", "topic").alias("line"))
    terms = topics.select(F.col("role").alias("k1"), F.col("topic").alias("k2"), F.col("rank").alias("k3"),
                          F.concat_ws("\t", "term", F.col("weight").cast("string")).alias("line"))
    spacers = topics.select("role", "topic").distinct().select(
        F.col("role").alias("k1"), F.col("topic").alias("k2"), F.lit(10 ** 6).alias("k3"), F.lit("").alias("line"))
    allp = heads.unionByName(markers).unionByName(terms).unionByName(spacers).withColumn("part", F.lit(0))
    return _numbered(allp)
