"""Exactly-once batch sinks for ``foreachBatch`` and readers of what they wrote.

Every micro-batch writes into its own folder ``batch_id=N`` with overwrite.
A batch that is replayed after a failure (same id, same input, as the
checkpoint's offset log guarantees) replaces its own earlier attempt, so
each input row lands exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.sources.tables import read_if_exists


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, with ``batch_id``; empty when nothing was written."""
    found = read_if_exists(spark, path)
    if found is None:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.IntegerType())])
        return spark.createDataFrame([], full)
    return found


def latest_per_key(log: DataFrame, keys) -> DataFrame:
    """From an append-only log of updated rows, the newest row of each key (by ``batch_id``).

    ``max_by`` aggregates partially on the map side, so each task ships one
    row per key however many batches updated it.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(query_builder, checkpoint: str, batch_fn, output_mode: str = "append") -> None:
    """Run a streaming DataFrame over all available input through ``batch_fn`` and wait for it.

    Progress is kept in ``checkpoint``; starting again with the same
    checkpoint resumes after the last committed batch.
    """
    q = (
        query_builder.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _snapshot_root(path: str) -> str:
    return path.rstrip("/") + "_compacted"


def _latest_snapshot(spark: SparkSession, path: str):
    snaps = read_if_exists(spark, _snapshot_root(path))
    if snaps is None:
        return None, None
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    return snaps.filter(F.col("upto") == upto).drop("upto"), int(upto)


def read_latest(spark: SparkSession, path: str, keys, schema: T.StructType) -> DataFrame:
    """The current row of each key from an update log and its newest compacted snapshot.

    Only batches newer than the snapshot are read (partition pruning on
    ``batch_id``), so reading stays cheap however long the stream has run.
    """
    log = read_batches(spark, path, schema)
    snap, upto = _latest_snapshot(spark, path)
    if snap is None:
        return latest_per_key(log, keys)
    newer = log.filter(F.col("batch_id") > upto)
    base = snap.withColumn("batch_id", F.lit(upto).cast("int"))
    return latest_per_key(base.unionByName(newer.select(*base.columns)), keys)


def compact_log(spark: SparkSession, path: str, keys, schema: T.StructType) -> int | None:
    """Fold the update log up to its newest batch into a snapshot ``<path>_compacted/upto=N``.

    Readers then start from the snapshot. Nothing is deleted; returns N, or
    None when the log is empty.
    """
    log = read_batches(spark, path, schema)
    newest = log.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    snap, upto = _latest_snapshot(spark, path)
    if upto is not None and upto >= newest:
        return upto
    log = log.filter(F.col("batch_id") <= newest)
    if snap is None:
        folded = latest_per_key(log, keys)
    else:
        base = snap.withColumn("batch_id", F.lit(upto).cast("int"))
        folded = latest_per_key(base.unionByName(log.filter(F.col("batch_id") > upto).select(*base.columns)), keys)
    folded.write.mode("errorifexists").parquet(f"{_snapshot_root(path)}/upto={int(newest)}")
    return int(newest)
