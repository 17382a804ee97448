"""Running totals over long groups, without one task per group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpointed


def totals_before(df: DataFrame, groups: list[str], order_col: str, totals: dict[str, tuple[Callable[[str], Column], str]]) -> DataFrame:
    """(groups, order_col, totals): per group and value of ``order_col``, aggregates over the group's rows with smaller values.

    ``totals`` maps a name to an aggregate that can be taken in parts
    (``F.sum``, ``F.max``, ``F.min``) and its column. Without earlier rows a total is null. Groups
    are values as stored, null included.

    Rows are first combined per value, then sorted into ranges that many tasks share.
    Each range runs through its own values and adds the totals of the ranges before it.
    """
    steps = df.groupBy(*groups, order_col).agg(*[agg(c).alias(name) for name, (agg, c) in totals.items()])
    placed = checkpointed(steps.repartitionByRange(*groups, order_col).withColumn("_range", F.spark_partition_id()))
    ranges = placed.groupBy(*groups, "_range").agg(*[agg(name).alias(name) for name, (agg, _) in totals.items()])
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_range").alias("_in"),
                           *[agg(name).over(earlier(groups, "_range")).alias(f"_{name}") for name, (agg, _) in totals.items()])
    same = F.col("_range") == F.col("_in")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    here = placed.select(*groups, order_col, "_range", *[
        agg(name).over(earlier(["_range", *groups], order_col)).alias(name) for name, (agg, _) in totals.items()])
    # Both parts go through the same aggregate, which skips nulls.
    both = lambda agg, name: F.aggregate(F.array(F.col(name), F.col(f"_{name}")), F.lit(None).cast(here.schema[name].dataType),
                                         lambda a, x: F.when(a.isNull(), x).when(x.isNull(), a).otherwise(COMBINE[agg](a, x)))
    return here.join(ranges, same).select(*groups, order_col, *[both(agg, name).alias(name) for name, (agg, _) in totals.items()])


COMBINE = {F.sum: lambda a, b: a + b, F.max: F.greatest, F.min: F.least}
