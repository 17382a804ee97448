"""Basket analyses of order lines: itemsets, rules and their reports.

A basket is the set of distinct non-null products of one order; every
order in ``order_lines`` is a basket, even an empty one, and counts in the
support denominator. Support 0.005 and confidence 0.3 are the defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.timeparse import utc_date
from contrail.operators import baskets as B
from contrail.operators import orders as O
from contrail.operators.itemset_updates import add_month, monthly_itemsets
from contrail.session import checkpointed, run_dir
from contrail.sources.tables import order_lines, products, purchases

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.3
TOP_K = 10


def _product_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.baskets(order_lines(spark, tables_dir).select("order_id", "product_id"))


def _mined(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> B.MinedItemsets:
    return B.mine_itemsets(_product_baskets(spark, tables_dir), min_support)


def order_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's distinct products, sorted, with its number of lines (repeats and nulls included)."""
    return _product_baskets(spark, tables_dir).select("order_id", "items", "n_lines")


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every product set bought together in at least ``ceil(min_support x N)`` baskets."""
    return _mined(spark, tables_dir, min_support).itemsets.select("items", "freq")


def association_rules(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Every rule X -> y with confidence at least ``min_confidence``, with lift and support."""
    rules = B.association_rules(_mined(spark, tables_dir, min_support), min_confidence)
    return rules.select("antecedent", "consequent", "confidence", "lift", "support")


def top_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent product sets, single products included."""
    return B.top_itemsets(_mined(spark, tables_dir), TOP_K)


def top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten association rules with the highest confidence."""
    rules = B.association_rules(_mined(spark, tables_dir), MIN_CONFIDENCE)
    return B.top_rules(rules, TOP_K).select("rank", "antecedent", "consequent", "confidence")


def product_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent product pairs with counts, confidences both ways and lift."""
    return B.pair_counts(_mined(spark, tables_dir))


def basket_rules(lines: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
                 k: int = TOP_K, order_col: str = "order_id", item_col: str = "product_id") -> DataFrame:
    """The basket job's result table: the top ``k`` itemsets and the top ``k`` rules.

    Section 'itemset' rows carry items and freq; section 'rule' rows carry
    the antecedent as items, the consequent, freq(X + y) and the confidence.
    """
    mined = B.mine_itemsets(B.baskets(lines, order_col, item_col), min_support)
    sets = B.top_itemsets(mined, k).select(
        F.lit("itemset").alias("section"), "rank", "items",
        F.lit(None).cast(mined.itemsets.schema["items"].dataType.elementType).alias("consequent"),
        "freq", F.lit(None).cast("double").alias("confidence"),
    )
    rules = B.top_rules(B.association_rules(mined, min_confidence), k).select(
        F.lit("rule").alias("section"), "rank", F.col("antecedent").alias("items"), "consequent", "freq", "confidence"
    )
    return sets.unionByName(rules)


def basket_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten itemsets and top ten rules of the order lines, as one table."""
    return basket_rules(order_lines(spark, tables_dir).select("order_id", "product_id"))


def basket_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The basket job's report as numbered text lines."""
    mined = _mined(spark, tables_dir)
    sets = B.top_itemsets(mined, TOP_K)
    rules = B.top_rules(B.association_rules(mined, MIN_CONFIDENCE), TOP_K)
    return B.report_lines(sets, rules, TOP_K)


def named_top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most confident rules with product names (trimmed) instead of ids."""
    rules = B.top_rules(B.association_rules(_mined(spark, tables_dir), MIN_CONFIDENCE), TOP_K)
    names = products(spark, tables_dir).select(F.col("product_id").alias("pid"), F.trim("product_name").alias("pname"))
    ante = rules.select("rank", F.posexplode("antecedent").alias("pos", "pid"))
    ante = ante.join(names, "pid", "left").groupBy("rank").agg(
        F.sort_array(F.collect_list(F.struct("pos", "pname"))).alias("ps")
    )
    ante = ante.select("rank", F.transform("ps", lambda s: s["pname"]).alias("antecedent_names"))
    cons = rules.select("rank", F.col("consequent").alias("pid"), "confidence").join(names, "pid", "left")
    out = cons.join(ante, "rank")
    return out.select("rank", "antecedent_names", F.col("pname").alias("consequent_name"), "confidence")


def department_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent sets of departments shopped together, and the rules between them."""
    lines = order_lines(spark, tables_dir).select("order_id", "product_id")
    depts = products(spark, tables_dir).select("product_id", "department")
    tagged = lines.join(depts, "product_id", "left").select("order_id", "department")
    mined = B.mine_itemsets(B.baskets(tagged, "order_id", "department"), MIN_SUPPORT)
    sets = mined.itemsets.select(
        F.lit("itemset").alias("section"), "items", F.lit(None).cast("string").alias("consequent"), "freq",
        F.lit(None).cast("double").alias("confidence"),
    )
    rules = B.association_rules(mined, MIN_CONFIDENCE).select(
        F.lit("rule").alias("section"), F.col("antecedent").alias("items"), "consequent", "freq", "confidence"
    )
    return sets.unionByName(rules)


def reorder_rules(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT,
                  min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules among re-bought products only, to tell habitual from first-time co-purchases.

    A basket holds the distinct products of an order's lines marked
    ``reordered``; every order in ``order_lines`` is a basket (empty when
    nothing was re-bought), so support is relative to all orders.
    """
    lines = order_lines(spark, tables_dir).select(
        "order_id", F.when(F.col("reordered") == 1, F.col("product_id")).alias("product_id"))
    mined = B.mine_itemsets(B.baskets(lines), min_support)
    return B.association_rules(mined, min_confidence).select("antecedent", "consequent", "confidence", "lift", "support")


def basket_recommendations(spark: SparkSession, tables_dir: str, min_support: float = MIN_SUPPORT,
                           min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Products that the association rules suggest for each order's basket, with the best confidence.

    A rule meets the baskets that hold the rarest product of its left side, so
    the most common products join with few rules.
    """
    bought = _product_baskets(spark, tables_dir).select("order_id", "items")
    mined = B.mine_itemsets(bought, min_support)
    single = mined.itemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    rules = B.association_rules(mined, min_confidence).select("antecedent", "consequent", "confidence")
    by_item = rules.withColumn("item", F.explode("antecedent")).join(single, "item")
    rules = by_item.groupBy("antecedent", "consequent", "confidence").agg(F.min_by("item", F.struct("freq", "item")).alias("item"))
    met = bought.withColumn("item", F.explode("items")).join(rules, "item")
    fits = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent"))
    return met.filter(fits).groupBy("order_id", F.col("consequent").alias("product_id")).agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("n_rules"))


def order_steps(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per two orders of a shopper in a row: ``items`` of the first and ``next_items`` of the second, maybe none."""
    place = Window.partitionBy("shopper_id").orderBy("order_number", "order_id")
    follows = O.distinct_headers(headers).select("order_id", F.lead("order_id").over(place).alias("next_id")).filter("next_id IS NOT NULL")
    bought = B.baskets(lines).select("order_id", "items")
    steps = follows.join(bought, "order_id", "left").join(
        bought.select(F.col("order_id").alias("next_id"), F.col("items").alias("next_items")), "next_id", "left")
    none = F.array().cast("array<bigint>")
    return steps.select(F.coalesce("items", none).alias("items"), F.coalesce("next_items", none).alias("next_items"))


def next_order_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product shoppers buy in their next order after buying certain products; buying again counts."""
    headers = purchases(spark, tables_dir).select("order_id", "shopper_id", "order_number")
    steps = order_steps(headers, order_lines(spark, tables_dir).select("order_id", "product_id"))
    return B.next_basket_rules(steps, MIN_SUPPORT, MIN_CONFIDENCE)


def monthly_baskets(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Baskets of the orders with a header, with the first day of the UTC month they were placed in."""
    month = F.trunc(utc_date(F.min("placed_at")), "month")
    return B.baskets(lines).join(headers.groupBy("order_id").agg(month.alias("month")), "order_id").select("month", "items").filter("month IS NOT NULL")


def itemset_updates_job(spark: SparkSession, tables_dir: str, store: str | None = None, min_support: float = MIN_SUPPORT) -> DataFrame:
    """The frequent product sets of each month and all before it, and whether they are new, kept or dropped.

    The sets live in a table under ``store`` (by default a new one under the shared folder), to
    which each month's orders are added in turn. Months that it holds already are left as they are.
    """
    store = store or run_dir(spark, "itemsets")
    found = checkpointed(monthly_baskets(purchases(spark, tables_dir), order_lines(spark, tables_dir)))
    for row in found.select("month").distinct().orderBy("month").collect():
        add_month(found.filter(F.col("month") == row["month"]), row["month"], store, min_support)
    return monthly_itemsets(spark, store)
