"""Forecasts of daily counts with a weekly rhythm."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The level follows the latest weeks; the rhythm, which is noisier, is read from more of them.
LEVEL_WEEKS = 4
RHYTHM_WEEKS = 12


def daily_forecast(counts: DataFrame, group: str, first: dt.date, last: dt.date, days: int = 14) -> DataFrame:
    """(``group``, day, forecast): expected counts of the ``days`` days after ``last``, from those of ``first`` to ``last``.

    ``counts`` has ``day`` and ``n`` at most once per group; days without a row count 0. The forecast
    is the mean of a day in the latest weeks times the weekday's share in a week. With less than a
    week to learn from, it is the mean of a day. Groups without a row from ``first`` to ``last`` get none.
    """
    weeks = ((last - first).days + 1) // 7
    age = F.date_diff(F.lit(last), "day")
    within = lambda n_days: F.when(age < n_days, F.col("n")).otherwise(0)
    level_days = 7 * min(weeks, LEVEL_WEEKS) or (last - first).days + 1
    rhythm_days = 7 * min(weeks, RHYTHM_WEEKS)
    # Days of one weekday have the same age, modulo a week.
    totals = counts.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy(group).agg(
        (F.sum(within(level_days)) / level_days).alias("level"), F.sum(within(rhythm_days)).alias("total"),
        F.array(*[F.sum(F.when(age % 7 == a, within(rhythm_days)).otherwise(0)) for a in range(7)]).alias("by_age"))
    ahead = totals.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    of_weekday = F.get("by_age", F.pmod(-F.col("ahead"), F.lit(7)))
    rhythm = F.coalesce(F.try_divide(7 * of_weekday, "total"), F.lit(1.0))
    return ahead.select(group, F.date_add(F.lit(last), F.col("ahead")).alias("day"), (F.col("level") * rhythm).alias("forecast"))
