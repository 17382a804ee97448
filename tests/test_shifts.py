"""Periods between shifts: every way to cut a short series, and planted shifts."""

import datetime as dt
import itertools
import math
import random

from contrail.operators import shifts


def _brute_cuts(days):
    values = [v for day in days for v in day]
    mean = sum(values) / len(values)
    penalty = 2 * sum((v - mean) ** 2 for v in values) / len(values) * math.log(len(values))
    ways = []
    for k in range(len(days)):
        for cut in itertools.combinations(range(1, len(days)), k):
            ends = [*cut, len(days)]
            parts = [[v for day in days[a:b] for v in day] for a, b in zip([0, *cut], ends)]
            cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + penalty * len(parts)
            ways.append((round(cost, 7), len(parts), [-e for e in ends], [0, *cut]))
    return min(ways)[-1]


def test_cuts_equal_the_best_of_all_ways():
    rng = random.Random(6)
    found = set()
    for _ in range(150):
        level = rng.choice([1.0, 2.5, 5.0])
        days = []
        for _ in range(rng.randrange(1, 9)):
            level = rng.choice([level, level, 1.0, 5.0])
            days.append([rng.choice([level, level, level, 2.5]) for _ in range(rng.randrange(1, 9))])
        cuts = shifts.best_cuts([len(d) for d in days], [sum(d) for d in days], [sum(v * v for v in d) for d in days])
        assert cuts == _brute_cuts(days), days
        found.add(len(cuts))
    assert len(found) > 2


def test_planted_shifts_are_found_and_an_even_series_has_one_period(spark):
    day = lambda i: dt.date(2026, 2, 1) + dt.timedelta(i)
    rows = [("Sky", day(i), 1.0 if 10 <= i < 15 else 5.0 - (k % 2)) for i in range(20) for k in range(30)]
    rows += [("Even", day(i), 2.5) for i in range(9)] + [("Even", day(9), None), ("None", day(1), None)]
    found = shifts.level_periods(spark.createDataFrame(rows, "airline string, day date, score double"), "airline", "day", "score")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Even", 1, day(0), day(8), 9, 2.5), ("Sky", 1, day(0), day(9), 300, 4.5), ("Sky", 2, day(10), day(14), 150, 1.0), ("Sky", 3, day(15), day(19), 150, 4.5)]
