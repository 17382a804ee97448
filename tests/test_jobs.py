"""Command-line jobs from CSV to text reports, and the CSV reader's quoting options."""

import os

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.sources.csv_exports import read_csv_posts


@pytest.fixture(scope="module")
def tweets_csv(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("csv") / "tweets")
    spark.read.parquet(f"{sf001}/tweets.parquet").coalesce(1).write.csv(
        path, header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return path


def _lines(path):
    out = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-"):
            with open(os.path.join(path, f), encoding="utf-8") as fh:
                out += fh.read().split("\n")[:-1]
    return out


def test_csv_round_trip_keeps_multiline_text(spark, sf001, tweets_csv):
    back = read_csv_posts(spark, tweets_csv)
    orig = spark.read.parquet(f"{sf001}/tweets.parquet")
    assert back.count() == orig.count()
    a = sorted((r.tweet_id, r.text) for r in orig.select(F.col("tweet_id").cast("string"), "text").collect())
    b = sorted((r.tweet_id, r.text) for r in back.select("tweet_id", "text").collect())
    assert a == b


def test_default_csv_options_split_quoted_newlines(spark, tmp_path):
    # Made-up export rows for the test.
    p = tmp_path / "x.csv"
    p.write_text('id,sent,text,created\n1,positive,"line one\nline two",2015-02-24 11:35:52 -0800\n'
                 '2,negative,"say ""hi"", ok",2015-02-24 11:35:52 -0800\n3,neutral,,2015-02-24 11:35:52 -0800\n')
    assert spark.read.csv(str(p), header=True).count() == 4
    good = read_csv_posts(spark, str(p)).collect()
    assert len(good) == 3 and good[0].text == "line one\nline two" and good[1].text == 'say "hi", ok'


def test_sentiment_tree_job_writes_report_once(spark, tweets_csv, tmp_path):
    out = str(tmp_path / "report")
    metrics = jobs.sentiment_job(spark, tweets_csv, out, model="tree")
    lines = _lines(out)
    assert lines[0].startswith("Confusion matrix")
    assert any(l.startswith("Accuracy = ") for l in lines)
    settings = [l for l in lines if l.startswith("Setting num_features = ")]
    assert lines[-3:] == settings and settings[0].endswith("(chosen)")
    assert lines[-4].startswith("Weighted false positive rate")
    assert len(lines) == metrics.count() + 1 + 3
    with pytest.raises(Exception):
        jobs.sentiment_job(spark, tweets_csv, out, model="tree")


def test_missing_columns_are_reported(spark, tmp_path):
    p = tmp_path / "y.csv"
    p.write_text("id,body\n1,hello\n")
    with pytest.raises(jobs.InputError):
        jobs.sentiment_job(spark, str(p), str(tmp_path / "o"))


def test_topics_job_report(spark, tweets_csv, tmp_path):
    out = str(tmp_path / "topics")
    topics = jobs.topics_job(spark, tweets_csv, out)
    lines = _lines(out)
    assert topics.count() == 200
    assert sum(l.startswith("TOPIC ") for l in lines) == 20
    assert sum("\t" in l for l in lines) == 200
    assert sum(l.startswith("Topics of the ") for l in lines) == 2


def test_baskets_job_report(spark, sf001, tmp_path):
    src = str(tmp_path / "lines")
    spark.read.parquet(f"{sf001}/order_lines.parquet").write.csv(src, header=True)
    out = str(tmp_path / "baskets")
    jobs.baskets_job(spark, src, out)
    lines = _lines(out)
    assert lines[0] == "The top 10 frequent item sets are" and lines[11] == "The top 10 association rules are"
    assert len(lines) == 22
    with pytest.raises(Exception):
        jobs.baskets_job(spark, src, out)


@pytest.mark.parametrize("model", ["logistic", "tree"])
def test_sentiment_jobs_finish_on_damaged_exports(spark, tmp_path, model):
    """Made-up posts, some with ids that are no number and some cut short."""
    rows = ["tweet_id;airline_sentiment;text"]
    for i in range(300):
        word, label = (("late", "negative"), ("fine", "neutral"), ("great", "positive"))[i % 3]
        rows.append(f"{'n/a' if i % 10 == 0 else i};{label};flight {i} was {word}")
    rows += ["301;negative", "302"]
    (tmp_path / "posts.csv").write_text("\n".join(rows) + "\n")
    how = jobs.Reading(multi_line=False, delimiter=";")
    metrics = jobs.sentiment_job(spark, str(tmp_path / "posts.csv"), str(tmp_path / "out"), model, how)
    assert metrics.filter("metric = 'accuracy'").first().value > 0.4


def test_baskets_of_text_ids(spark, tmp_path):
    lines = ["order_id,product_id"] + [f"o{i},{p}" for i in range(20) for p in ("tea", "milk")] + ["o20,tea"]
    (tmp_path / "lines.csv").write_text("\n".join(lines) + "\n")
    jobs.baskets_job(spark, str(tmp_path / "lines.csv"), str(tmp_path / "out"))
    assert any("milk tea" in line for line in _lines(str(tmp_path / "out")))
