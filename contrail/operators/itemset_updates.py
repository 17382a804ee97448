"""Frequent itemsets kept in a stored table that each month's baskets update.

A set that is frequent over all baskets is frequent in the earlier ones or in the
new ones, at the same support. So a month's load mines its own baskets only. Earlier
baskets are read just to count the sets that are new to the table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.baskets import BROADCAST_SETS, min_count, mine_itemsets
from contrail.session import checkpointed
from contrail.sources.tables import read_if_exists


def count_sets(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    """``sets`` (``items``, distinct and sorted like the baskets') with ``n``, how many baskets contain each whole.

    A basket follows the beginnings of the sets item by item and keeps what may still be added,
    so it never meets a set whose beginning it lacks, and each basket's work is its own.
    """
    sets = checkpointed(sets.select("items"))
    n_sets, longest = sets.agg(F.count(F.lit(1)), F.max(F.size("items"))).first()
    begun = F.transform("items", lambda x, i: F.struct(F.slice("items", 1, i).alias("items"), x.alias("item")))
    more = sets.select(F.inline(begun)).groupBy("items").agg(F.collect_set("item").alias("more"))
    more = F.broadcast(more) if n_sets <= BROADCAST_SETS else more
    held, levels = baskets.select(F.slice("items", 1, 0).alias("items"), F.col("items").alias("rest")), []
    grown = F.transform("rest", lambda x, i: F.struct(
        F.when(F.array_contains("more", x), F.concat("items", F.array(x))).alias("items"), F.slice("rest", i + 2, F.size("rest")).alias("rest")))
    for _ in range(longest or 0):
        held = held.join(more, "items").select(F.inline(grown)).filter("items IS NOT NULL").persist(StorageLevel.MEMORY_AND_DISK)
        levels.append(held)
    found = sets.select("items", F.lit(0).alias("one"))
    for level in levels:
        found = found.unionByName(level.select("items", F.lit(1).alias("one")))
    counts = checkpointed(found.groupBy("items").agg(F.sum("one").alias("n"), F.min("one").alias("least")).filter("least = 0").drop("least"))
    for level in levels:
        level.unpersist()
    return counts


def _loads(spark: SparkSession, store: str) -> list:
    """The finished loads in order of their months: month, folder and number of baskets; one row a month."""
    loads = read_if_exists(spark, f"{store}/loads")
    return [] if loads is None else loads.orderBy("month").collect()


def add_month(baskets: DataFrame, month: date, store: str, min_support: float = 0.005) -> bool:
    """Adds a month's baskets (``items``, sorted) to the table under ``store``; False if the month is there already.

    Every load writes a folder of its own and then, last, its line in ``loads``. A load that
    stops early is ignored and can be run again. Months must come in order; an earlier one than
    the latest raises a ValueError, as it would change months already reported.
    """
    spark = baskets.sparkSession
    loads = _loads(spark, store)
    if any(load["month"] == month for load in loads):
        return False
    if loads and month < loads[-1]["month"]:
        raise ValueError(f"{month} comes before {loads[-1]['month']}, which is loaded already")
    folder = f"{store}/{month}-{uuid.uuid4().hex[:12]}"
    baskets.select("items").write.parquet(f"{folder}/baskets")
    new = spark.read.parquet(f"{folder}/baskets")
    mined = mine_itemsets(new, min_support)
    enough = min_count(min_support, mined.n_baskets + sum(load["n_baskets"] for load in loads))
    sets = mined.itemsets.withColumn("change", F.lit("new"))
    if loads:
        known = spark.read.parquet(f"{loads[-1]['folder']}/itemsets").filter("change <> 'dropped'").select("items", "freq")
        before = spark.read.parquet(*(f"{load['folder']}/baskets" for load in loads))
        first = mined.itemsets.join(known, "items", "left_anti")
        gone = known.join(mined.itemsets, "items", "left_anti")
        parts = known.withColumn("known", F.lit(True)).unionByName(mined.itemsets.withColumn("known", F.lit(False)))
        for part in (count_sets(before, first), count_sets(new, gone)):
            parts = parts.unionByName(part.select("items", F.col("n").alias("freq"), F.lit(False).alias("known")))
        sets = parts.groupBy("items").agg(F.sum("freq").alias("freq"), F.max("known").alias("known"))
        is_frequent = F.col("freq") >= enough
        sets = sets.select("items", "freq", F.when(F.col("known"), F.when(is_frequent, "kept").otherwise("dropped")).when(is_frequent, "new").alias("change"))
    sets.filter("change IS NOT NULL").write.parquet(f"{folder}/itemsets")
    spark.createDataFrame([(month, folder, mined.n_baskets)], "month date, folder string, n_baskets long").write.mode("append").parquet(f"{store}/loads")
    return True


def monthly_itemsets(spark: SparkSession, store: str) -> DataFrame:
    """Per loaded month: the sets frequent in it or in the month before, with ``freq`` so far and ``change`` (new, kept or dropped)."""
    table = spark.createDataFrame([], "month date, items array<long>, freq long, change string")
    for load in _loads(spark, store):
        table = table.unionByName(spark.read.parquet(f"{load['folder']}/itemsets").withColumn("month", F.lit(load["month"])))
    return table
