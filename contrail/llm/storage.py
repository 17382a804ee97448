"""Intermediate tables in the cluster's shared folder, and row selection by document key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Lost executors then cost no recomputation, and the reread table carries its
    true size and no partitioning, so adaptive execution can broadcast it or
    split its hot keys in later joins. The files lie under ``contrail-runs`` in
    ``spark.checkpoint.dir`` and may go once the results are written.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def content_key(text: Column) -> Column:
    """64-bit hash that tells apart the texts of rows sharing a document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_winners(docs: DataFrame, judged: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` that ``judged`` (id, content, kept) keeps, one row for each kept entry.

    Only the ids of dropped rows are joined with the texts. Rows that repeat
    both id and text cannot be told apart by key; where such a pair is kept,
    one of them is picked after the join.
    """
    keys = judged.groupBy("id", "content").agg(
        F.count("*").alias("copies"), F.max("kept").alias("kept"))
    keys = stored(keys.filter(~F.col("kept") | (F.col("copies") > 1)), "dropped-keys")
    same = lambda other: docs[id_col].eqNullSafe(other["id"]) & (content_key(docs[text_col]) == other["content"])
    dropped, repeated = keys.filter(~F.col("kept")), keys.filter("kept")
    if repeated.isEmpty():
        return docs.join(dropped, same(dropped), "left_anti")
    content = f"content of {text_col}"
    once = docs.join(repeated, same(repeated), "left_semi").withColumn(content, content_key(docs[text_col]))
    return docs.join(keys, same(keys), "left_anti").unionByName(once.dropDuplicates([id_col, content]).drop(content))


def hashed_sample(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows with an id, picked by a hash of it, so reruns agree.

    A cut on the hash comes first, as otherwise every task would offer ``most`` rows.
    """
    rows = rows.filter(F.col(id_col).isNotNull())
    place = F.xxhash64(id_col)
    share = min(1.0, 1.2 * most / max(1, rows.count()))
    cut = min(2**63 - 1, int((share - 0.5) * 2**64))
    return rows.filter(place <= cut).orderBy(place, id_col).limit(most)
