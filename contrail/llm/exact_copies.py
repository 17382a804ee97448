"""Exact copies of texts, found by progressive refinement.

Texts can only be equal if their lengths are, then their openings, then their
full hashes. Each step looks only at rows whose group in the step before had
two members or more, so most texts are never hashed whole. What a step passes
on is a bitmap of a fixed size, not a list of keys: it is broadcast to the
scan, and no text is shuffled. A false bit costs one needless hash and never a
wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import content_key, keep_winners, stored

OPENING_CHARS = 128
# 2,048 bitmaps of 4 KB: at most 8 MB are broadcast, whatever the size of the corpus.
BITMAPS = 2048
BITS = 32768


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITMAPS * BITS))


def _shared(rows: DataFrame, key: Column) -> DataFrame:
    """Bitmaps that mark every value of ``key`` found in two rows or more."""
    repeated = rows.groupBy(_slot(key).alias("slot")).count().filter("count > 1")
    return repeated.groupBy(F.floor(F.col("slot") / BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITS).alias("bits"))


def _marked(rows: DataFrame, key: Column, shared: DataFrame) -> DataFrame:
    """Rows of ``rows`` with ``suspect`` lowered to false where ``key`` is not marked."""
    slot, bits = _slot(key), F.broadcast(shared)
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(slot % BITS / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    hit = F.getbit(byte.cast("int"), (slot % 8).cast("int")) == 1
    joined = rows.join(bits, F.floor(slot / BITS) == bits["part"], "left")
    return joined.withColumn("suspect", F.col("suspect") & F.coalesce(hit, F.lit(False))).drop("part", "bits")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, the ``carry`` columns, keep_id, group_size, kept.

    Texts are equal when identical after no change; null counts as empty. Of
    equal texts the row with the largest id stays (a null id is the smallest;
    of rows that repeat the id too, exactly one stays), and ``keep_id`` is its
    id. ``carry`` names further columns to derive from each row. An empty table
    gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body"), F.lit(True).alias("suspect"),
                       *[c.alias(f"carry_{n}") for n, c in (carry or {}).items()])
    length = F.octet_length("body").cast("string")
    opening = F.concat_ws(":", length, F.substring("body", 1, OPENING_CHARS))
    for key in (length, opening):
        lengths_or_openings = stored(_shared(rows.filter("suspect"), key), "copy-filter")
        rows = _marked(rows, key, lengths_or_openings)
    rows = stored(rows.select(
        "id", *[f"carry_{n}" for n in carry or {}], F.monotonically_increasing_id().alias("row"),
        F.when(F.col("suspect"), F.sha2("body", 256)).alias("digest")), "copy-digests")
    # Texts without a full hash are alone; the row number keeps their keys apart.
    rows = rows.withColumn("digest", F.coalesce("digest", F.col("row").cast("string")))
    groups = stored(rows.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.max(F.struct("id", "row")).alias("best")).filter("group_size > 1"),
        "copy-groups")
    found = rows.join(groups, "digest", "left")
    return found.select(
        F.col("id").alias(id_col), *[F.col(f"carry_{n}").alias(n) for n in carry or {}],
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text, by the rules of :func:`find_copies`."""
    found = find_copies(docs, id_col, text_col, {"content": content_key(F.col(text_col))})
    return keep_winners(docs, found.select(F.col(id_col).alias("id"), "content", "kept"), id_col, text_col)
