"""Runs of events that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.timeparse import utc_date
from contrail.session import checkpointed

DAY_MICROS = 86_400 * 1_000_000


def with_episode(spans: DataFrame, by: list[str]) -> DataFrame:
    """``spans`` with ``started_at``, the start of the longest run of spans less than 24 hours apart that each belongs to.

    A span runs from ``first_at`` to ``last_at`` within one UTC day. ``by`` names the columns that
    tell the runs of different parties apart; null is a party of its own.

    Events of one day always share a run, so a party is first reduced to a row per day. However
    many events one party has, only its days are sorted in one task.
    """
    spans = spans.withColumn("_day", utc_date("first_at"))
    days = spans.groupBy(*by, "_day").agg(F.min("first_at").alias("_first"), F.max("last_at").alias("_last"))
    in_order = Window.partitionBy(*by).orderBy("_day")
    before = F.lag("_last").over(in_order)
    follows = F.unix_micros("_first") - F.unix_micros(before) < DAY_MICROS
    days = days.withColumn("_opens", F.when(F.coalesce(follows, F.lit(False)), None).otherwise(F.col("_first")))
    # Written first, so that a join with a party that has very many spans can be split.
    days = checkpointed(days.select(*[F.col(c).alias(f"_of_{c}") for c in by], F.col("_day").alias("_on"),
                                    F.last("_opens", ignorenulls=True).over(in_order).alias("started_at")))
    same = F.col("_day") == F.col("_on")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return spans.join(days, same).drop("_day", "_on", *[f"_of_{c}" for c in by])
