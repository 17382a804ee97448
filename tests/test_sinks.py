"""Exactly-once batch sinks: replays replace their attempt, the newest row per key wins, empty logs read empty."""

from pyspark.sql import types as T

from contrail.streaming.sinks import latest_per_key, read_batches, read_latest, write_batch

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_empty_log_reads_empty(spark, tmp_path):
    df = read_batches(spark, str(tmp_path / "none"), SCHEMA)
    assert df.count() == 0 and df.columns == ["k", "v", "batch_id"]
    assert read_latest(spark, str(tmp_path / "none"), "k", SCHEMA).count() == 0


def test_replayed_batch_replaces_its_attempt_and_newest_wins(spark, tmp_path):
    path = str(tmp_path / "log")
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), path, 0)
    write_batch(spark.createDataFrame([("a", 99)], SCHEMA), path, 1)
    write_batch(spark.createDataFrame([("a", 2)], SCHEMA), path, 1)
    log = read_batches(spark, path, SCHEMA)
    assert log.count() == 3
    cur = {r.k: r.v for r in latest_per_key(log, "k").collect()}
    assert cur == {"a": 2, "b": 1}
