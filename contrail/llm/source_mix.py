"""Mixing the documents of several sources to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue, one pass after the other up
to the permitted number of repeats. A document's virtual finish time is the
number of words its source has sent when it ends, divided by the source's target.
Taking all queues together in the order of finish times keeps every source near
its share at any point, and the mix ends when the total budget is spent.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import content_key, stored

WORD = r"[^\x20\x09-\x0D]+"
# Each source's queue is summed in 1,024 pieces, so that no task holds a large source.
PIECE_BITS = 10
# Finish times are counted in steps of this share of the mix to find where the budget ends.
STEPS = 4096


def targets(sizes: DataFrame, weights: tuple[float, ...], budget: float, repeats: float) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: what each source gives to the mix.

    Sources in the order of their names by code point, null last, take
    ``weights`` in turn. They share ``budget`` times the total size by weight;
    no target exceeds ``repeats`` times its source's size, and what is left
    over goes to the others by weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    everyone = Window.partitionBy()
    rows = rows.withColumn("limit", F.col("source_size") * repeats).withColumn(
        "total", F.sum("source_size").over(everyone) * budget)
    # Sources reach their limits in the order of limit by weight, as the level of all rises.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("limit").over(order), F.lit(0.0))
    weight_left = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(order), F.lit(0.0))
    rows = rows.withColumn("full", F.col("limit") * weight_left <= F.col("weight") * (F.col("total") - before))
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everyone), F.lit(0.0))
    share = F.col("weight") / F.sum(F.when(~F.col("full"), F.col("weight"))).over(everyone)
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(left * share).alias("target"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), budget: float = 1.5, repeats: int = 2, seed: int = 42) -> DataFrame:
    """One row per row of ``docs``: id, content, size (words), source_size, target, copies, finish.

    ``copies`` (0 to ``repeats``) says how often the mix takes the document and
    ``finish`` when it does so first. Null texts have size 0, null is a
    source of its own, rows that repeat id and text are taken equally often,
    and a source without a word gives nothing. The order depends on ids, texts
    and ``seed`` alone, so reruns agree.
    """
    content = content_key(F.col(text_col))
    rows = stored(docs.select(
        F.col(id_col).alias("id"), content.alias("content"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), content).alias("place")), "mix-sizes")
    rows = rows.withColumn("piece", F.shiftrightunsigned("place", 64 - PIECE_BITS))
    pieces = stored(rows.groupBy("source", "piece").agg(F.sum("size").alias("piece_size")), "mix-pieces")
    sizes = pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    planned = stored(targets(sizes, weights, budget, repeats), "mix-targets")
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("offset", F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)))
    pieces = pieces.join(planned, pieces["source"].eqNullSafe(planned["source"])).select(
        pieces["source"].alias("of"), F.col("piece").alias("at"), "offset", "source_size", "target")
    queue = Window.partitionBy("source", "piece").orderBy("place")
    sent = F.col("offset") + F.sum("size").over(queue)
    rows = rows.join(stored(pieces, "mix-offsets"), rows["source"].eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
    rows = stored(rows.select("id", "content", "size", "source_size", "target",
                              F.when(F.col("target") > 0, sent / F.col("target")).alias("finish")), "mix-times")
    finishes = [F.col("finish") + F.col("source_size") * k / F.col("target") for k in range(repeats)]
    total = planned.agg(F.sum("target")).first()[0] or 0.0
    cut = _budget_end(rows.filter("target > 0"), finishes, total * (1 + 1e-12))  # sums of fractions may round down
    taken = reduce(add, [F.when(F.col("target") > 0, (f <= cut).cast("int")).otherwise(0) for f in finishes])
    return rows.select("id", "content", "size", "source_size", "target", taken.alias("copies"), "finish")


def _budget_end(rows: DataFrame, finishes: list[Column], total: float) -> float:
    """The last finish time up to which the words of all sources together stay within ``total``."""
    times = rows.select("size", F.explode(F.array(*finishes)).alias("finish"))
    times = times.withColumn("step", F.least(F.floor(F.col("finish") * STEPS), F.lit(4 * STEPS)))
    steps = times.groupBy("step").agg(F.sum("size").alias("size"))
    steps = steps.withColumn("sent", F.sum("size").over(Window.orderBy("step")))
    over = steps.filter(F.col("sent") > total).orderBy("step").first()
    if over is None:
        return math.inf
    within = times.filter(F.col("step") == over["step"]).withColumn("sent", F.sum("size").over(Window.orderBy("finish")))
    last = within.filter(F.col("sent") + (over["sent"] - over["size"]) <= total).agg(F.max("finish")).first()[0]
    return math.nextafter(over["step"] / STEPS, 0) if last is None else last


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **plan) -> DataFrame:
    """The documents that :func:`mix_plan` takes, in the order of their virtual finish times.

    A document taken twice is there twice, its second copy one pass of its source later.
    """
    planned = mix_plan(docs, id_col, text_col, source_col, **plan).filter("copies > 0")
    copies = planned.groupBy("id", "content").agg(
        F.max("copies").alias("mix copies"), F.max("finish").alias("mix finish"),
        F.max(F.col("source_size") / F.col("target")).alias("mix pass"))
    copies = stored(copies.withColumnRenamed("id", "mix id").withColumnRenamed("content", "mix content"), "mix-copies")
    taken = docs.join(copies, docs[id_col].eqNullSafe(copies["mix id"]) & (content_key(docs[text_col]) == copies["mix content"]))
    taken = taken.withColumn("mix turn", F.explode(F.sequence(F.lit(0), F.col("mix copies") - 1)))
    at = F.col("`mix finish`") + F.col("`mix turn`") * F.col("`mix pass`")
    return taken.repartitionByRange(at).sortWithinPartitions(at).select(*[docs[c] for c in docs.columns])
