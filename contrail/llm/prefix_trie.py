"""The trie of turns that conversations begin with in common, with totals per node.

A node stands for a sequence of turns with which at least one conversation
starts. Nodes are named by a 128-bit digest of that sequence. The conversations
are spread over tasks; each task gives the nodes it meets the slots of a
minimal perfect hash table, whose columns are flat arrays, and adds values up
from children to parents, deepest first. Sums of the tasks' tables complete the
trie, so a node that many conversations share costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.storage import stored

# Turns that one slot table takes in at once.
TABLE_ROWS = 1 << 20
NODE = ["depth", "node_a", "node_b"]
ROW_FIELDS = ["conv", *NODE, "parent_a", "parent_b", "own", "leaf", "saved"]
SUM_FIELDS = ("depth int, node_a long, node_b long, parent_a long, parent_b long, conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long")


class Trie(NamedTuple):
    """``nodes``: one row per node. ``ends``: the node (its ``conv_id`` and ``depth``) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def assign_slots(keys: np.ndarray) -> np.ndarray:
    """A slot for each row of ``keys`` (n x 2, uint64): equal rows share one, and slots 0, 1, ... are all in use.

    Rows are hashed to places of a table twice their number. Places whose rows
    all hold one key are settled; the others try again with another hash.
    """
    slots, left, used, salt = np.empty(len(keys), np.int64), np.arange(len(keys)), 0, 0
    while left.size:
        salt += 1
        mixed = (keys[left, 0] ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9) + keys[left, 1]
        mixed ^= mixed >> np.uint64(29)
        place = (mixed % np.uint64(2 * left.size)).astype(np.int64)
        holder = np.empty(2 * left.size, np.int64)
        holder[place] = left
        torn = np.zeros(2 * left.size, bool)
        torn[place[(keys[left] != keys[holder[place]]).any(1)]] = True
        settled = ~torn[place]
        taken = np.zeros(2 * left.size, np.int64)
        taken[place[settled]] = 1
        slots[left[settled]] = used + (taken.cumsum() - 1)[place[settled]]
        used += int(taken.sum())
        left = left[~settled]
    return slots


def node_sums(rows: pd.DataFrame, carried: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """Totals of the nodes in ``rows``, and what flows on to the parent of the last row if that is not among them.

    ``rows`` hold whole conversations, deepest turn first; the first and the
    last may be cut. ``carried`` is what the first row gets from its cut-off
    deeper turns: leaves and saved tokens of its subtree, and new children.
    """
    slots = assign_slots(rows[["node_a", "node_b"]].to_numpy(np.int64).view(np.uint64))
    conv, depth = rows["conv"].to_numpy(), rows["depth"].to_numpy()
    size = int(slots.max()) + 1
    row_of = np.empty(size, np.int64)
    row_of[slots] = np.arange(len(rows))
    follows = np.flatnonzero(conv[1:] == conv[:-1])
    parent = np.full(size, -1)
    parent[slots[follows]] = slots[follows + 1]

    own = rows["own"].to_numpy(np.int64)
    members = np.bincount(slots, minlength=size)
    first = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(first, slots, conv)
    totals = np.zeros((size, 2), np.int64)
    np.add.at(totals, slots, rows[["leaf", "saved"]].to_numpy(np.int64))
    totals[slots[0]] += carried[:2]
    children = np.zeros(size, np.int64)
    np.add.at(children, slots[follows + 1], own[follows])
    children[slots[0]] += carried[2]

    level = depth[row_of]
    order = np.argsort(-level, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        at = at[parent[at] >= 0]
        np.add.at(totals, parent[at], totals[at])

    last = slots[-1]
    cut = depth[-1] > 0
    on = np.array([*(totals[last] if parent[last] < 0 else (0, 0)), own[-1]]) if cut else np.zeros(3, np.int64)
    found = rows.iloc[row_of][[*NODE, "parent_a", "parent_b"]].assign(
        conv_id=first, n_convs=members, n_children=children, n_leaves=totals[:, 0], saved_tokens=totals[:, 1])
    return found, on


def _shard_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size, carried = [], 0, np.zeros(3, np.int64)
    for batch in chain(batches, [None]):
        if batch is not None and len(batch):
            held.append(batch)
            size += len(batch)
        if held and (batch is None or size >= TABLE_ROWS):
            found, carried = node_sums(pd.concat(held, ignore_index=True), carried)
            held, size = [], 0
            yield found


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and number of first turns, with the digests of that prefix and of the one before.

    A prefix is named by the exclusive or of the hashes of its turns, each taken
    with its place, so one running aggregate names all prefixes.
    """
    place = Window.partitionBy("conv").orderBy("has_turn", F.asc_nulls_first("turn"), "said_a", "said_b")
    placed = turns.withColumn("depth", F.row_number().over(place) - 1).withColumn("is_end", F.lead("conv").over(place).isNull())
    marks = {x: F.when(F.col("has_turn"), F.xxhash64("depth", f"said_{x}")).otherwise(F.lit(0).cast("long")) for x in "ab"}
    placed = placed.select("conv", "depth", "is_end", "chars", *[m.alias(f"mark_{x}") for x, m in marks.items()])
    place = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for x in "ab":
        placed = placed.withColumn(f"node_{x}", F.bit_xor(f"mark_{x}").over(place))
    return placed.select("conv", *NODE, *[F.col(f"node_{x}").bitwiseXOR(F.col(f"mark_{x}")).alias(f"parent_{x}") for x in "ab"],
                         "is_end", "chars")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text") -> Trie:
    """The trie of all conversations' turns (role and text).

    Per node: ``conv_id``, the smallest conversation that starts with it;
    ``depth``, its number of turns; ``parent_conv_id`` (null for the root);
    ``n_convs`` that start with it; ``n_children``; ``n_leaves``, nodes
    without children in its subtree; and ``saved_tokens``, the characters that
    storing each shared turn of the subtree once saves.

    Conversation ids are whole numbers; rows without one are left out. Null
    roles and texts count as empty. Turns run by ``turn_col``, nulls first, ties
    by a hash of role and text. ``conversations`` may name further ones that have
    no turns. Without any conversation the trie has no node.
    """
    said = [F.coalesce(c, F.lit("")) for c in (role_col, text_col)]
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.lit(True).alias("has_turn"), F.col(turn_col).alias("turn"),
        F.xxhash64(F.lit("a"), *said).alias("said_a"), F.xxhash64(F.lit("b"), *said).alias("said_b"), F.length(said[1]).alias("chars"))
    everyone = rows.select("conv")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.filter(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv")))
    start = everyone.distinct().withColumn("has_turn", F.lit(False))
    prefixes = stored(_prefixes(rows.unionByName(start, allowMissingColumns=True)), "prefixes")

    counts = prefixes.groupBy(*NODE).agg(F.min("conv").alias("conv"), F.count("*").alias("n"), F.count_if("is_end").alias("n_ends"))
    # Each node's own values go to its smallest conversation, so every one is added up once. The join's key holds the
    # conversation, which leaves no hot key.
    owned = prefixes.join(stored(counts, "prefix-counts"), ["conv", *NODE], "left")
    owned = owned.select("conv", *NODE, "parent_a", "parent_b", F.col("n").isNotNull().alias("own"),
                         F.coalesce(F.col("n") == F.col("n_ends"), F.lit(False)).alias("leaf"),
                         F.coalesce((F.col("n") - 1) * F.coalesce("chars", F.lit(0)), F.lit(0)).alias("saved"))
    parts = owned.repartition("conv").sortWithinPartitions("conv", F.desc("depth")).select(*ROW_FIELDS).mapInPandas(_shard_sums, SUM_FIELDS)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(parts.groupBy(*NODE, "parent_a", "parent_b").agg(F.min("conv_id").alias("conv_id"), *sums), "trie-nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(above, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    ends = prefixes.filter("is_end").select(F.col("conv").alias("ending_conv_id"), *NODE)
    ends = ends.join(nodes.select(*NODE, "conv_id"), NODE).select("ending_conv_id", "conv_id", F.col("depth").cast("long").alias("depth"))
    return Trie(named, ends)
