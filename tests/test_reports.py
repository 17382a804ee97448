"""Text renderings of results: line order and formats on small hand-made tables."""

from contrail.operators import metrics as M
from contrail.plans import reports


def test_metrics_report_order(spark):
    df = spark.createDataFrame([("neg", "neg"), ("neg", "pos"), ("pos", "pos")], "t string, p string")
    lines = [r.line for r in reports.metrics_report(M.metric_rows(M.confusion(df, "t", "p"))).orderBy("line_no").collect()]
    assert lines[0].startswith("Confusion matrix")
    assert lines[1:4] == ["neg -> neg: 1", "neg -> pos: 1", "pos -> pos: 1"]
    assert lines[4] == "Accuracy = 0.666667"
    assert lines[5:9] == ["Precision(neg) = 1.000000", "Recall(neg) = 0.500000",
                          "False positive rate(neg) = 0.000000", "F1 score(neg) = 0.666667"]
    assert lines[-4:] == ["Weighted precision = 0.833333", "Weighted recall = 0.666667",
                          "Weighted F1 score = 0.666667", "Weighted false positive rate = 0.166667"]


def test_topics_report_layout(spark):
    t = spark.createDataFrame(
        [("best", "Sky", 0, 0, "gate", 0.5), ("best", "Sky", 0, 1, "crew", 0.25), ("worst", "Low", 0, 0, "bags", 0.9)],
        "role string, airline string, topic int, rank int, term string, weight double")
    lines = [r.line for r in reports.topics_report(t).orderBy("line_no").collect()]
    assert lines == ["Topics of the best airline: Sky", "TOPIC 0", "gate\t0.5", "crew\t0.25", "",
                     "Topics of the worst airline: Low", "TOPIC 0", "bags\t0.9", ""]
