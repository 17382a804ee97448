"""Classifier steps: reference SQL for labels and splits, learning checks and report laws."""

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same, duck
from contrail.operators import classify as C
from contrail.plans import classify as P
from contrail.plans import classify_sql as S


@pytest.mark.parametrize("name,sql", [("label_index", S.LABEL_INDEX_SQL), ("train_test_split", S.TRAIN_TEST_SPLIT_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    d = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


def test_label_index_example(spark):
    df = spark.createDataFrame([("z",), ("b",), ("m",), ("m",)], "airline_sentiment string")
    from pyspark.ml.feature import StringIndexer

    m = StringIndexer(inputCol="airline_sentiment", outputCol="label", stringOrderType="frequencyDesc").fit(df)
    assert list(m.labels) == ["m", "b", "z"]


def test_split_is_repeatable_and_balanced(spark, sf001):
    sf01 = sf001.replace("sf0.01", "sf0.1")
    a = P.train_test_split(spark, sf01)
    b = P.train_test_split(spark, sf01).repartition(7)
    assert a.count() == a.select("tweet_id").distinct().count()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.filter(F.col("split") == "train").count() / a.count()
    assert abs(share - 0.8) < 0.01


def test_margin_auc_three_classes(spark):
    from pyspark.ml.linalg import Vectors

    # Scores are the class-1 margins; labels 1 and 2 count as positive.
    rows = [(0.9, 1), (0.8, 0), (0.7, 2), (0.4, 1), (0.4, 0), (0.1, 2), (0.0, 0)]
    df = spark.createDataFrame([(Vectors.dense([0.0, s, 0.0]), float(l)) for s, l in rows], ["rawPrediction", "label"])
    assert abs(C.MarginAUCEvaluator().evaluate(df) - 0.625) < 1e-12


def test_cv_scores_shape(spark, sf001):
    s = P.logistic_cv_scores(spark, sf001).collect()
    assert len(s) == 6 and sum(r.chosen for r in s) == 1
    best = max(r.mean_metric for r in s)
    assert [r for r in s if r.chosen][0].mean_metric == best
    t = P.tree_cv_scores(spark, sf001).collect()
    assert len(t) == 3 and sum(r.chosen for r in t) == 1
    assert all(0.0 <= r.mean_metric <= 1.0 for r in t)


def _check_predictions(pred, train_labels):
    rows = pred.collect()
    assert len(rows) >= 1000
    shares = {}
    for r in rows:
        shares[r.true_label] = shares.get(r.true_label, 0) + 1
    acc = sum(r.true_label == r.predicted_label for r in rows) / len(rows)
    assert acc > max(shares.values()) / len(rows)
    assert {r.predicted_label for r in rows} <= set(train_labels)
    return rows


def test_models_learn_at_sf01(spark, sf001):
    sf01 = sf001.replace("sf0.01", "sf0.1")
    labels = [r.airline_sentiment for r in P.label_index(spark, sf01).collect()]
    lr = _check_predictions(P.logistic_sentiment_predictions(spark, sf01), labels)
    assert all(0.0 < r.probability <= 1.0 for r in lr)
    _check_predictions(P.tree_sentiment_predictions(spark, sf01), labels)


def test_identical_texts_get_identical_predictions(spark, sf001):
    pred = P.logistic_sentiment_predictions(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/tweets.parquet").select("tweet_id", "text").dropDuplicates(["tweet_id"])
    j = pred.join(texts, "tweet_id").groupBy("text").agg(F.count_distinct("predicted_label").alias("k"))
    assert j.filter(F.col("k") > 1).count() == 0


@pytest.mark.parametrize("job", ["sentiment_logistic_job", "sentiment_tree_job"])
def test_job_report_laws(spark, sf001, job):
    sf001 = sf001.replace("sf0.01", "sf0.1")
    rows = getattr(P, job)(spark, sf001).collect()
    frac = 0.8 if job == "sentiment_logistic_job" else 0.7
    data = C.hash_split(P._labelled(spark, sf001), "tweet_id", frac)
    n_test = data.filter(F.col("split") == "test").count()
    matrix = [r for r in rows if r.metric == "matrix"]
    assert sum(r.value for r in matrix) == n_test
    acc = [r.value for r in rows if r.metric == "accuracy"][0]
    largest = data.filter("split = 'test'").groupBy("airline_sentiment").count().agg(F.max("count")).first()[0]
    assert acc > largest / n_test
    wr = [r.value for r in rows if r.metric == "weighted_recall"][0]
    assert abs(acc - wr) < 1e-12
    classes = {r.true_label for r in matrix}
    for m in ("precision", "recall", "fpr", "f1"):
        assert {r.true_label for r in rows if r.metric == m} == classes


def test_exported_posts_are_scored(spark, sf001):
    from contrail.plans.ingest import tweet_csv_ingest

    sf01 = sf001.replace("sf0.01", "sf0.1")
    pred = P.score_exported_posts(spark, sf01)
    recs = tweet_csv_ingest(spark, sf01).filter("status = 'ok' AND text IS NOT NULL")
    assert pred.count() == recs.count()
    j = pred.join(recs.select("export_id", "record_no", "airline_sentiment"), ["export_id", "record_no"])
    j = j.filter(F.col("airline_sentiment").isin("negative", "neutral", "positive")).collect()
    assert len(j) >= 1000
    shares = {}
    for r in j:
        shares[r.airline_sentiment] = shares.get(r.airline_sentiment, 0) + 1
    agree = sum(r.airline_sentiment == r.predicted_label for r in j) / len(j)
    assert agree > max(shares.values()) / len(j)
    assert all(0.0 < r.probability <= 1.0 for r in j)


def test_logistic_can_be_selected_by_f1(spark, sf001):
    train, _ = P._split(spark, sf001, 0.8)
    s = C.tune_logistic(train, "tweet_id", selection="f1").scores.collect()
    assert len(s) == 6 and sum(r.chosen for r in s) == 1
    assert all(0.0 <= r.mean_metric <= 1.0 for r in s)


def test_calibration_mends_a_score_that_is_too_sure(spark):
    # Outcomes come half as often as the score says.
    rows = spark.range(20000).select(F.col("id").alias("tweet_id"), F.rand(1).alias("raw"), F.rand(2).alias("luck")).withColumn(
        "is_negative", F.col("luck") < F.col("raw") / 2)
    found = P.calibrated(rows.filter("tweet_id % 2 = 0"), rows.filter("tweet_id % 2 = 1")).cache()
    table = {(r.stage, r.tenth): r for r in P.reliability(found).collect()}
    error = lambda stage: sum(r.n * abs(r.mean_probability - r.share) for (s, _), r in table.items() if s == stage) / 10000
    assert error("before") > 0.2 and error("after") < 0.03
    points = [(r.raw, r.calibrated) for r in found.orderBy("raw").collect()]
    assert all(a[1] <= b[1] for a, b in zip(points, points[1:]))
    assert P.calibrated(rows, rows.limit(0)).filter("calibrated <> raw").count() == 0


def test_complaint_probabilities_rank_complaints_first(spark, sf001):
    found = P.complaint_probabilities(spark.read.parquet(f"{sf001}/tweets.parquet"))
    mean = {r.is_negative: r.c for r in found.groupBy("is_negative").agg(F.avg("calibrated").alias("c")).collect()}
    assert mean[True] > mean[False] + 0.1


def test_rows_of_a_tree_fit_are_spread(spark):
    rows = C._spread(spark.range(0, 1_000_000, 1, 1))
    assert rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1.2 * C.TREE_PART_ROWS
    few = spark.range(0, 1000, 1, 1)
    assert C._spread(few) is few
