"""Periods of a daily series between which its level shifts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs are sums of many fractions; those closer than this share of the whole count as equal.
TOLERANCE = 1e-9


def best_cuts(n: Sequence[float], total: Sequence[float], squares: Sequence[float]) -> list[int]:
    """First days of the periods that cost least, for days with ``n`` values each, their sums and sums of squares.

    A period costs the squared distances of its values from their mean, plus twice
    the variance of all values times the logarithm of their number. Of equal costs
    fewer periods win, then the longer first period that differs.
    """
    n, total, squares = (np.r_[0.0, np.cumsum(x)] for x in (n, total, squares))
    spread = max(0.0, squares[-1] - total[-1] ** 2 / n[-1])
    penalty, near = 2 * spread / n[-1] * np.log(n[-1]), TOLERANCE * max(1.0, squares[-1])
    days = len(n) - 1
    cost, periods, end = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.zeros(days + 1, np.int64)
    for first in range(days - 1, -1, -1):
        after = np.arange(first + 1, days + 1)
        within = squares[after] - squares[first] - (total[after] - total[first]) ** 2 / (n[after] - n[first])
        costs = within + penalty + cost[after]
        least = np.flatnonzero(costs <= costs.min() + near)
        fewest = least[periods[after[least]] == periods[after[least]].min()][-1]
        cost[first], periods[first], end[first] = costs[fewest], periods[after[fewest]] + 1, after[fewest]
    cuts = [0]
    while end[cuts[-1]] < days:
        cuts.append(int(end[cuts[-1]]))
    return cuts


def level_periods(scores: DataFrame, group_col: str, day_col: str, score_col: str) -> DataFrame:
    """(group, period_no, first_day, last_day, n_scored, rating): the periods of every group, and their mean scores.

    Scores are first summed up per day, so a group's task sees one row a day however many
    scores there are. Null scores are left out.
    """
    scores = scores.filter(F.col(score_col).isNotNull())
    score = F.col(score_col).cast("double")
    daily = scores.groupBy(F.col(group_col).alias("key"), F.col(day_col).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = np.array(best_cuts(days["n"], days["total"], days["squares"]))
        ends = np.r_[starts[1:], len(days)]
        n = np.add.reduceat(days["n"].to_numpy(), starts)
        return pd.DataFrame({"key": days["key"][0], "period_no": np.arange(1, len(starts) + 1), "first_day": days["day"][starts].to_numpy(),
                             "last_day": days["day"][ends - 1].to_numpy(), "n_scored": n,
                             "rating": np.add.reduceat(days["total"].to_numpy(), starts) / n})

    kind = daily.schema["key"].dataType.simpleString()
    found = daily.groupBy("key").applyInPandas(periods, f"key {kind}, period_no int, first_day date, last_day date, n_scored long, rating double")
    return found.withColumnRenamed("key", group_col)
