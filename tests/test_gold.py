"""Crowd-versus-gold metrics: reference SQL, the ten-pair example and ROC AUC by brute force."""

import pytest

from table_checks import assert_same, duck
from contrail.operators import metrics as M
from contrail.plans import gold as P
from contrail.plans import gold_sql as S

CASES = [
    ("gold_confusion_matrix", S.GOLD_CONFUSION_MATRIX_SQL),
    ("gold_accuracy", S.GOLD_ACCURACY_SQL),
    ("gold_class_metrics", S.GOLD_CLASS_METRICS_SQL),
    ("gold_weighted_metrics", S.GOLD_WEIGHTED_METRICS_SQL),
    ("confidence_roc_auc", S.CONFIDENCE_ROC_AUC_SQL),
    ("airline_gold_agreement", S.AIRLINE_GOLD_AGREEMENT_SQL),
    ("negative_reason_gold_metrics", S.NEGATIVE_REASON_GOLD_METRICS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


PAIRS = [(0, 0)] * 3 + [(1, 1)] * 2 + [(1, 0), (0, 1), (0, 2), (1, 2), (3, 0)]  # (predicted, true)


def test_ten_pair_example(spark):
    df = spark.createDataFrame(PAIRS, "prediction long, label long")
    cm = M.confusion(df, "label", "prediction")
    classes = {r.label: r for r in M.class_metrics(cm).collect()}
    assert set(classes) == {0, 1, 2}
    r0, r1, r2 = classes[0], classes[1], classes[2]
    assert (round(r0.precision, 6), round(r0.recall, 6), round(r0.fpr, 6), round(r0.f1, 6)) == (0.6, 0.6, 0.4, 0.6)
    assert (round(r1.precision, 6), round(r1.recall, 6), round(r1.fpr, 6), round(r1.f1, 6)) == (
        0.5, 0.666667, 0.285714, 0.571429)
    assert (r2.precision, r2.recall, r2.fpr, r2.f1) == (0.0, 0.0, 0.0, 0.0)
    w = M.weighted_metrics(M.class_metrics(cm)).first()
    assert [round(x, 6) for x in w] == [0.45, 0.5, 0.471429, 0.285714]
    assert M.accuracy(cm).first().accuracy == 0.5


def test_matches_multiclass_metrics(spark):
    from pyspark.mllib.evaluation import MulticlassMetrics

    df = spark.createDataFrame([(float(p), float(t)) for p, t in PAIRS], "prediction double, label double")
    mm = MulticlassMetrics(df.rdd.map(tuple))
    cm = M.confusion(df, "label", "prediction")
    classes = {r.label: r for r in M.class_metrics(cm).collect()}
    for c, r in classes.items():
        assert abs(r.precision - mm.precision(c)) < 1e-12
        assert abs(r.recall - mm.recall(c)) < 1e-12
        assert abs(r.fpr - mm.falsePositiveRate(c)) < 1e-12
        assert abs(r.f1 - mm.fMeasure(c, 1.0)) < 1e-12
    w = M.weighted_metrics(M.class_metrics(cm)).first()
    assert abs(w.weighted_precision - mm.weightedPrecision) < 1e-12
    assert abs(w.weighted_f1 - mm.weightedFMeasure()) < 1e-12
    assert abs(w.weighted_fpr - mm.weightedFalsePositiveRate) < 1e-12


def test_single_true_class_has_null_fpr(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b")], "t string, p string")
    cm = M.confusion(df, "t", "p")
    r = M.class_metrics(cm).first()
    assert r.fpr is None
    assert M.weighted_metrics(M.class_metrics(cm)).first().weighted_fpr is None


def test_auc_example(spark):
    rows = [(0.9, True), (0.8, False), (0.7, True), (0.4, True), (0.4, False), (0.1, True), (0.0, False)]
    df = spark.createDataFrame(rows, "score double, positive boolean")
    assert abs(M.roc_auc(df, "score", "positive") - 0.625) < 1e-12
    assert M.roc_auc(df.filter("positive"), "score", "positive") is None


def test_report_rows_use_zero_for_empty_fpr(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b")], "t string, p string")
    rows = {(r.metric, r.true_label): r.value for r in M.metric_rows(M.confusion(df, "t", "p")).collect()}
    assert rows[("fpr", "a")] == 0.0 and rows[("weighted_fpr", None)] == 0.0
    assert rows[("accuracy", None)] == 0.5 and rows[("recall", "a")] == 0.5
