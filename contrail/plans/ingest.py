"""Ingest of exported CSV files and of collected posts into curated tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpointed
from contrail.sources.csv_exports import check_records, parse_exports
from contrail.sources.tables import TWEET_COLUMNS, read_if_exists, tweet_exports


def checked_exports(exports: DataFrame) -> DataFrame:
    """Every record of every export file, validated and typed."""
    return check_records(parse_exports(exports))


def tweet_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per export record: status, the first failing check, and the key fields of good records."""
    c = checked_exports(tweet_exports(spark, tables_dir))
    return c.select("export_id", "record_no", "status", "reason", "tweet_id", "airline", "airline_sentiment", "text")


def manifest_path_for(posts_path: str) -> str:
    return posts_path.rstrip("/") + "_files"


def ingest_exports(spark: SparkSession, exports: DataFrame, posts_path: str, quarantine_path: str,
                   manifest_path: str | None = None) -> int:
    """Append good records (all fifteen columns) to ``posts_path`` and bad ones to ``quarantine_path``.

    Each run writes its rows into its own ``ingest=<id>`` folder of both
    tables and then, last, records the files it loaded in the manifest
    (``<posts_path>_files`` by default). Files already in the manifest are
    skipped, so rerunning a file adds nothing twice. A run that stops before
    its manifest entry leaves folders that :func:`read_ingested` ignores,
    and its files are loaded again by the next run. The checked records are
    checkpointed first, so the writes do not recompute them. Returns the
    number of files ingested.
    """
    manifest_path = manifest_path or manifest_path_for(posts_path)
    done = read_if_exists(spark, manifest_path)
    new = exports if done is None else exports.join(done.select("export_id").distinct(), "export_id", "left_anti")
    files = checkpointed(new.select("export_id", "file_name"))
    n_files = files.count()
    if not n_files:
        return 0
    ingest_id = uuid.uuid4().hex
    checked = checkpointed(checked_exports(new.join(files.select("export_id"), "export_id", "left_semi")))
    checked.filter(F.col("status") == "ok").select("export_id", "record_no", *TWEET_COLUMNS).write.mode(
        "errorifexists").parquet(f"{posts_path.rstrip('/')}/ingest={ingest_id}")
    checked.filter(F.col("status") == "bad").select("export_id", "file_name", "record_no", "reason", "raw").write.mode(
        "errorifexists").parquet(f"{quarantine_path.rstrip('/')}/ingest={ingest_id}")
    files.withColumn("ingest", F.lit(ingest_id)).write.mode("append").parquet(manifest_path)
    return n_files


def read_ingested(spark: SparkSession, table_path: str, manifest_path: str) -> DataFrame:
    """The rows of a table written by :func:`ingest_exports` whose run completed."""
    runs = spark.read.parquet(manifest_path).select("ingest").distinct()
    return spark.read.parquet(table_path).join(runs, "ingest", "left_semi").drop("ingest")
