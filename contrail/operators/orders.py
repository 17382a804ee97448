"""De-duplication and per-order roll-ups of order headers and order lines.

Order headers may be logged twice (exact copies per ``order_id``) and
order lines may be sent twice (exact copies per ``(order_id,
add_to_cart_order)``). Orders are small, so everything keyed by order is
free of skew; per-shopper and per-product figures are built from
per-order partial aggregates so that heavy shoppers and the hot product
cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("order_id", "add_to_cart_order")
# Rows compress to a few bytes each, so a partition of ordinary size in bytes would hold too many to aggregate in memory.
PART_ROWS = 1_000_000


def row_parts(rows: DataFrame) -> int:
    """How many partitions hold ``rows`` with about a million in each at most, and keep all cores busy."""
    return max(rows.count() // PART_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism)


def by_order(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """``rows`` placed by ``order_id``, in ``parts`` partitions or as many as their number asks for.

    Tables placed in equally many partitions join by order without another shuffle.
    """
    return rows.repartition(parts or row_parts(rows), "order_id")


def distinct_headers(purchases: DataFrame, parts: int | None = None) -> DataFrame:
    """One header per ``order_id`` (repeated headers are exact copies)."""
    return by_order(purchases, parts).dropDuplicates(["order_id"])


def distinct_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """One line per ``(order_id, add_to_cart_order)`` (repeats are exact copies).

    The lines are hash-partitioned by ``order_id`` alone: that placement also
    satisfies the de-duplication on the full key and every later join or
    roll-up by order, so the largest table is shuffled once.
    """
    return by_order(lines, parts).dropDuplicates(list(LINE_KEY))


def per_order_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Per order: distinct lines, reordered lines among them and distinct non-null products."""
    d = distinct_lines(lines, parts)
    return d.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("reordered").alias("reordered_lines"),
        F.count_distinct("product_id").alias("products"),
    )


def delay_micros(logged: str = "logged_at", placed: str = "placed_at"):
    return F.unix_micros(F.col(logged)) - F.unix_micros(F.col(placed))


def hash_fraction(key, salt: str):
    """A repeatable pseudo-random number in [0, 1) from a key and a salt.

    The first 32 bits of ``md5(salt || key)``: it depends only on the key,
    never on row order or partitioning, and DuckDB can compute it too.
    """
    digest = F.md5(F.concat(F.lit(salt), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
