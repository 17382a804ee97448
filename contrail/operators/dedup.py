"""Repeated rows: reports of copies and merges that keep the latest version of each key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_if_exists


def version_report(df: DataFrame, key: str, columns, gain_col: str | None = None) -> DataFrame:
    """Per key with two or more rows: copies, distinct versions and the columns that differ.

    One aggregation per key: a column differs when its non-null values are
    not all equal (min != max) or when some rows are null and others not.
    Only one distinct aggregate is used, so no rows are multiplied.
    """
    others = [c for c in columns if c != key]
    aggs = [F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*columns)).alias("versions")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
    if gain_col:
        aggs.append((F.max(f"{gain_col}_count") - F.min(f"{gain_col}_count")).alias("_gain"))
    g = df.groupBy(key).agg(*aggs).filter(F.col("copies") >= 2)
    flags = [
        F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
               | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies"))), F.lit(c))
        for c in sorted(others)
    ]
    out = g.select(key, "copies", "versions", F.array_compact(F.array(*flags)).alias("changed"),
                   *([F.col("_gain").alias(f"{gain_col}_gain")] if gain_col else []))
    return out


def latest_versions(df: DataFrame, key: str, order_cols, columns) -> DataFrame:
    """One row per key: the row that is largest by ``order_cols`` (nulls lowest), then by all columns.

    The extra columns make the order total, so the result does not depend on
    row order or batching, and merging it again with any subset of its input
    changes nothing. The maximum is partial on the map side, so a key with
    many versions costs one record per task.
    """
    rest = [c for c in columns if c not in order_cols]
    last = df.groupBy(F.col(key).alias("_key")).agg(F.max(F.struct(*order_cols, *rest)).alias("_row"))
    return last.select("_row.*").select(*columns)


def upsert_latest(spark: SparkSession, updates: DataFrame, table_path: str, key: str, order_cols, columns) -> DataFrame:
    """Merge ``updates`` into the table at ``table_path`` keeping the latest version per key.

    Each merge writes the whole new table to a folder of its own under
    ``table_path`` and then, last, adds that folder's name to the manifest
    ``<table_path>_merges``. Readers take the newest folder listed there, so
    a merge that was interrupted leaves files that nothing reads and the next
    merge goes on from the last complete one. Returns the new table. Merges
    must not run at the same time.
    """
    manifest = f"{table_path.rstrip('/')}_merges"
    merges = read_if_exists(spark, manifest)
    newest = merges.orderBy(F.desc("merge")).first() if merges is not None else None
    rows = updates.select(*columns)
    if newest is not None:
        rows = spark.read.parquet(f"{table_path.rstrip('/')}/{newest['folder']}").select(*columns).unionByName(rows)
    folder = f"merge-{uuid.uuid4().hex}"
    target = f"{table_path.rstrip('/')}/{folder}"
    latest_versions(rows, key, order_cols, columns).write.parquet(target)
    done = spark.createDataFrame([(newest["merge"] + 1 if newest else 1, folder)], "merge int, folder string")
    done.coalesce(1).write.mode("append").parquet(manifest)
    return spark.read.parquet(target)
