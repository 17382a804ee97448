"""Baskets, frequent itemsets and single-consequent association rules."""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpointed

# Frequent sets of one level that are sent to all tasks; more are joined by shuffle.
BROADCAST_SETS = 100_000


def baskets(lines: DataFrame, order_col: str = "order_id", item_col: str = "product_id") -> DataFrame:
    """One row per order: its distinct non-null items sorted ascending, and its line count.

    Repeated lines and repeated items count once in ``items``; an order whose
    items are all null gets an empty basket. Orders are small (bounded line
    counts), so collecting a set per order never concentrates a hot item.
    """
    return lines.groupBy(order_col).agg(
        F.array_sort(F.collect_set(item_col)).alias("items"), F.count(F.lit(1)).alias("n_lines")
    )


def min_count(min_support: float, n_baskets: int) -> int:
    """``ceil(min_support x n_baskets)`` in exact decimal arithmetic."""
    return int(math.ceil(Decimal(repr(min_support)) * n_baskets))


class MinedItemsets:
    """Frequent itemsets of a basket table, materialised once.

    ``itemsets`` has ``items`` (sorted) and ``freq``; ``n_baskets`` counts all
    baskets, empty ones included; ``min_freq`` is the support threshold.
    """

    def __init__(self, itemsets: DataFrame, n_baskets: int, min_freq: int):
        self.itemsets = itemsets
        self.n_baskets = n_baskets
        self.min_freq = min_freq


def mine_itemsets(basket_df: DataFrame, min_support: float = 0.005, items_col: str = "items",
                  ends: Callable[[Column], Column] | None = None, longest: int | None = None) -> MinedItemsets:
    """All itemsets, of at most ``longest`` items if given, contained in at least ``ceil(min_support x N)`` baskets.

    With ``ends``, items for which it holds may only end a set; baskets must have them last,
    and items of a set keep the order of the baskets.

    Sets grow by one larger item at a time, and a basket follows only the frequent sets
    it contains. Per such set it keeps the items that may still be added, so no basket is
    ever sent to another task: each level shuffles partial counts only, and a hot item costs
    one record per task.
    """
    items = F.array_distinct(items_col)
    b = basket_df.select((F.array_sort(items) if ends is None else items).alias("rest")).persist(StorageLevel.MEMORY_AND_DISK)
    n = b.count()
    threshold = min_count(min_support, n)
    found = basket_df.sparkSession.createDataFrame([], basket_df.select(F.col(items_col).alias("items")).schema).withColumn(
        "freq", F.lit(0).cast("long"))
    held, levels = b.filter("size(rest) > 0").select(F.slice("rest", 1, 0).alias("items"), "rest"), [b]
    after = lambda x, i: F.slice("rest", i + 2, F.size("rest"))
    rest = after if ends is None else lambda x, i: F.when(ends(x), F.slice("rest", 1, 0)).otherwise(after(x, i))
    while n and (longest is None or len(levels) <= longest):
        counts = held.select("items", F.explode("rest").alias("item")).groupBy("items", "item").agg(F.count(F.lit(1)).alias("freq"))
        frequent = checkpointed(counts.filter(F.col("freq") >= threshold))
        size = frequent.count()
        if not size:
            break
        found = found.unionByName(frequent.select(F.concat("items", F.array("item")).alias("items"), "freq"))
        more = frequent.groupBy("items").agg(F.collect_set("item").alias("more"))
        more = F.broadcast(more) if size <= BROADCAST_SETS else more
        kept = held.join(more, "items").select("items", F.array_intersect("rest", "more").alias("rest"))
        grown = F.transform("rest", lambda x, i: F.struct(F.concat("items", F.array(x)).alias("items"), rest(x, i).alias("rest")))
        held = kept.select(F.inline(grown)).filter("size(rest) > 0").persist(StorageLevel.MEMORY_AND_DISK)
        levels.append(held)
    sets = checkpointed(found)
    for level in levels:
        level.unpersist()
    return MinedItemsets(sets, n, threshold)


def association_rules(mined: MinedItemsets, min_confidence: float = 0.3) -> DataFrame:
    """Rules ``X -> y`` with one item on the right and ``freq(X + y) / freq(X) >= min_confidence``.

    Every frequent itemset of two or more items yields one candidate per
    member (its consequent); the antecedent's frequency comes from an
    equi-join on the sorted item array. Output: antecedent (sorted),
    consequent, confidence, lift, support and ``freq`` = freq(X + y).
    """
    sets = mined.itemsets
    n = float(mined.n_baskets)
    cand = sets.filter(F.size("items") >= 2).select(
        "items", F.col("freq").alias("freq"), F.explode("items").alias("consequent")
    ).withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq"))
    single = sets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("cons_freq")
    )
    rules = cand.join(ante, "antecedent").join(single, "consequent")
    rules = rules.withColumn("confidence", F.col("freq") / F.col("ante_freq"))
    rules = rules.filter(F.col("confidence") >= F.lit(min_confidence))
    return rules.select(
        "antecedent",
        "consequent",
        "confidence",
        (F.col("confidence") / (F.col("cons_freq") / F.lit(n))).alias("lift"),
        (F.col("freq") / F.lit(n)).alias("support"),
        "freq",
    )


def ranked(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k (a top-k, then a window over k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_itemsets(mined: MinedItemsets, k: int = 10) -> DataFrame:
    """The ``k`` most frequent itemsets; ties by items compared element-wise, shorter prefix first."""
    return ranked(mined.itemsets, [F.desc("freq"), F.asc("items")], k).select("rank", "items", "freq")


def top_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most confident rules; ties by antecedent, then consequent."""
    order = [F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")]
    return ranked(rules, order, k)


def pair_counts(mined: MinedItemsets) -> DataFrame:
    """Frequent pairs ``a < b`` with both single counts, both confidences and lift."""
    n = float(mined.n_baskets)
    sets = mined.itemsets
    pairs = sets.filter(F.size("items") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"), F.col("freq").alias("n_ab")
    )
    single = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), F.col("freq").alias("n"))
    a = single.select(F.col("item").alias("product_a"), F.col("n").alias("n_a"))
    b = single.select(F.col("item").alias("product_b"), F.col("n").alias("n_b"))
    out = pairs.join(a, "product_a").join(b, "product_b")
    return out.select(
        "product_a",
        "product_b",
        "n_ab",
        "n_a",
        "n_b",
        (F.col("n_ab") / F.col("n_a")).alias("conf_ab"),
        (F.col("n_ab") / F.col("n_b")).alias("conf_ba"),
        (F.col("n_ab") * F.lit(n) / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def report_lines(top_sets: DataFrame, top_rule_df: DataFrame, k: int = 10) -> DataFrame:
    """The basket report as numbered text lines: heading, itemsets, heading, rules."""
    spark = top_sets.sparkSession
    head1 = spark.createDataFrame([(0, 0, f"The top {k} frequent item sets are")], "part int, pos int, line string")
    head2 = spark.createDataFrame([(2, 0, f"The top {k} association rules are")], "part int, pos int, line string")
    sets = top_sets.select(
        F.lit(1).alias("part"),
        F.col("rank").alias("pos"),
        F.concat_ws("|", F.array_join(F.transform("items", lambda x: x.cast("string")), " "),
                    F.col("freq").cast("string")).alias("line"),
    )
    rules = top_rule_df.select(
        F.lit(3).alias("part"),
        F.col("rank").alias("pos"),
        F.concat_ws(
            "|",
            F.array_join(F.transform("antecedent", lambda x: x.cast("string")), " "),
            F.col("consequent").cast("string"),
            F.format_string("%.6f", F.round("confidence", 6)),
        ).alias("line"),
    )
    allp = head1.unionByName(sets).unionByName(head2).unionByName(rules)
    w = Window.orderBy("part", "pos")
    return allp.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def next_basket_rules(steps: DataFrame, min_support: float = 0.005, min_confidence: float = 0.3) -> DataFrame:
    """Rules ``X -> y``: who buys all of X buys y in the next order. ``steps`` has two arrays, ``items`` and ``next_items``.

    Both orders of a step are mined as one basket that tells a product now from the
    same product next: the first gets an even code, the second an odd one. Output:
    antecedent (sorted), consequent, ``n_both`` steps with both, confidence and lift.
    """
    codes = F.concat(F.transform("items", lambda x: x * 2), F.transform("next_items", lambda x: x * 2 + 1))
    is_next = lambda x: x.bitwiseAND(F.lit(1)) == 1
    mined = mine_itemsets(steps.select(codes.alias("items")), min_support, ends=is_next)
    product = lambda x: F.shiftright(x, 1)
    sets = mined.itemsets.withColumn("later", F.filter("items", is_next)).withColumn("now", F.filter("items", lambda x: ~is_next(x)))
    rules = sets.filter("size(later) = 1 AND size(now) > 0").select("now", F.col("later")[0].alias("later"), F.col("freq").alias("n_both"))
    first = sets.filter("size(later) = 0").select("now", F.col("freq").alias("n_first"))
    second = sets.filter("size(later) = 1 AND size(now) = 0").select(F.col("later")[0].alias("later"), F.col("freq").alias("n_second"))
    rules = rules.join(first, "now").join(second, "later").withColumn("confidence", F.col("n_both") / F.col("n_first"))
    return rules.filter(F.col("confidence") >= min_confidence).select(
        F.transform("now", product).alias("antecedent"), product(F.col("later")).alias("consequent"), "n_both", "confidence",
        (F.col("confidence") / (F.col("n_second") / F.lit(float(mined.n_baskets)))).alias("lift"))
