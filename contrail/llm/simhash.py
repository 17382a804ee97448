"""Near-duplicate texts by SimHash fingerprints and the general pigeonhole principle.

A text's 64-bit fingerprint holds the majority of each bit over the hashes of
its word shingles. Texts whose fingerprints differ in few bits are linked, and
linked texts form one group.

Candidates come from bit partitions with thresholds of their own. If the
thresholds, each plus one, add up to the permitted distance plus one, any two
fingerprints within that distance agree up to the threshold in at least one
partition. Correlated bits share a partition, and dynamic programming picks
the partitions and thresholds that promise the fewest candidates on the
corpus at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, islice
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.storage import content_key, keep_winners, stored

BITS = 64
BLOCK_BITS = 16
# Hashes whose bits are counted at once; bounds the memory that a very long text takes.
HASHES_AT_ONCE = 1 << 16
# A key to shuffle costs about as much as this many candidates to verify.
KEY_COST = 2000
# Fingerprints that one verification holds, twice over; larger buckets are split into pairs of parts.
PART_ROWS = 1 << 15


def fingerprint(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit fingerprint of a text; 0 if it has no word."""
    words = (text or "").encode().lower().split()  # on bytes both act on ASCII characters only
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in islice(shingles, HASHES_AT_ONCE)], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _bits(prints: pd.Series) -> np.ndarray:
    return np.unpackbits(prints.to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlated_blocks(prints: DataFrame) -> list[list[int]]:
    """The 64 bits in four blocks; bits that rise and fall together share a block."""

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            x = np.column_stack([_bits(batch["print"]), np.ones(len(batch), np.uint8)]).astype(np.float32)
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(total.size), "n": total.ravel().astype(np.int64)})

    cells = prints.select("print").mapInPandas(together, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    both = np.zeros((BITS + 1) ** 2)
    for row in cells.collect():
        both[row["cell"]] = row["n"]
    both = both.reshape(BITS + 1, BITS + 1) / max(1.0, both[-1])
    mean = both[-1, :BITS]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    tie = np.abs((both[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread))
    free, blocks = list(range(BITS)), []
    while free:
        block = [max(free, key=lambda b: tie[b, free].sum())]
        free.remove(block[0])
        while len(block) < BLOCK_BITS:
            block.append(max(free, key=lambda b: tie[b, block].sum()))
            free.remove(block[-1])
        blocks.append(sorted(block))
    return blocks


def _close_shares(prints: DataFrame, blocks: list[list[int]], most: int) -> np.ndarray:
    """[block, d]: share of all pairs of fingerprints that differ in exactly d bits of the block."""
    weights = 1 << np.arange(BLOCK_BITS)

    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((len(blocks), 1 << BLOCK_BITS), np.int64)
        for batch in batches:
            bits = _bits(batch["print"])
            for k, block in enumerate(blocks):
                seen[k] += np.bincount(bits[:, block] @ weights, minlength=1 << BLOCK_BITS)
        found = np.flatnonzero(seen.ravel())
        yield pd.DataFrame({"cell": found, "n": seen.ravel()[found]})

    # At most 4 x 65,536 sums, however many fingerprints there are.
    cells = prints.select("print").mapInPandas(values, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(blocks) << BLOCK_BITS)
    counts[cells["cell"].to_numpy(np.int64)] = cells["n"]
    counts = counts.reshape(len(blocks), -1)
    counts /= np.maximum(1, counts.sum(1, keepdims=True))
    at = np.arange(1 << BLOCK_BITS)
    flips = lambda d: (sum(1 << b for b in bits) for bits in combinations(range(BLOCK_BITS), d))
    return np.array([[sum(c @ c[at ^ f] for f in flips(d)) for d in range(min(most, 2) + 1)] for c in counts])


def allocate(shares: np.ndarray, n: int, distance: int) -> list[tuple[int, int, int]]:
    """Partitions (first block, end block, threshold) with the least expected work for ``n`` fingerprints.

    Blocks are taken to be independent of each other, since correlated bits
    share one. ``best[b][u]`` is the least cost for the first b blocks with u
    of the distance + 1 units given out, a partition of threshold t taking
    t + 1 units and a partition left unused taking none.
    """
    units = distance + 1
    best: list[dict[int, tuple[float, list]]] = [{0: (0.0, [])}]
    for end in range(1, len(shares) + 1):
        here: dict[int, tuple[float, list]] = {}
        for first in range(end):
            near = np.ones(1)
            for block in shares[first:end]:
                near = np.convolve(near, block)
            for used, (cost, chosen) in best[first].items():
                for take in range(min(units - used, shares.shape[1]) + 1):
                    keys = comb((end - first) * BLOCK_BITS, take - 1) if take else 0
                    work = cost + n * keys * KEY_COST + (n * n / 2 * near[:take].sum() if take else 0)
                    if work < here.get(used + take, (np.inf,))[0]:
                        here[used + take] = (work, chosen + ([(first, end, take - 1)] if take else []))
        best.append(here)
    return best[-1][units][1]


def bucket_masks(blocks: list[list[int]], partitions: list[tuple[int, int, int]]) -> list[int]:
    """Bit masks such that any two fingerprints in reach are equal under one of them at least."""
    signed = lambda bits: int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))
    masks = []
    for first, end, threshold in partitions:
        bits = [b for block in blocks[first:end] for b in block]
        masks += [signed(set(bits) - set(out)) for out in combinations(bits, threshold)]
    return masks


def _spanning_links(bucket: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all fingerprints of a bucket which links within the bucket connect.

    Every fingerprint is compared with those not reached yet, so a group of n
    near copies gives n - 1 links, not n * n / 2.
    """
    rest = bucket
    while rest.size > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                yield one, found


def _verify(distance: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in chain(batches, [None]):
            rows = kept if batch is None else batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            if rows is None or rows.empty:
                continue
            keys = rows[["mask", "value", "one", "other"]].to_numpy(np.int64)
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)])
            if batch is not None:  # the last bucket may go on in the next batch
                kept, ends = rows.iloc[starts[-1]:], starts[1:]
                starts = starts[:-1]
            else:
                ends = np.r_[starts[1:], len(rows)]
            prints, found = rows["print"].to_numpy(np.int64).view(np.uint64), []
            for s, e in zip(starts, ends):
                if e - s > 1:
                    found += [(one, near) for one, near in _spanning_links(prints[s:e], distance)]
            if found:
                ones = np.array([a for a, _ in found]).repeat([b.size for _, b in found])
                yield pd.DataFrame({"a": ones.view(np.int64), "b": np.concatenate([b for _, b in found]).view(np.int64)})

    return links


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): links between different fingerprints that connect all that lie within ``distance``."""
    n = prints.count()
    blocks = correlated_blocks(prints)
    masks = bucket_masks(blocks, allocate(_close_shares(prints, blocks, distance), n, distance))
    keyed = prints.select("print", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask"))
    keyed = keyed.withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
    sizes = keyed.groupBy("mask", "value").count().filter("count > 1")
    parts = sizes.select("mask", "value", F.ceil(F.col("count") / PART_ROWS).alias("parts"))
    # Every pair of parts of a bucket meets in one task, and no task holds more than two parts.
    keyed = keyed.join(stored(parts, "buckets"), ["mask", "value"]).withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")))
    keyed = keyed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    keyed = keyed.select("mask", "value", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "print")
    bucket = ["mask", "value", "one", "other"]
    return keyed.repartition(*bucket).sortWithinPartitions(*bucket).mapInPandas(_verify(distance), "a long, b long")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: id, content (hash of the text), print, root, component_id.

    ``print`` is the fingerprint and ``root`` the group's smallest one.
    ``component_id`` is the smallest id that the row reaches over links between
    fingerprints at ``distance`` bits or fewer. Texts without a word, null ones
    included, have fingerprint 0 and are linked like any other. Null ids are
    ignored in ``component_id`` unless a group has no other. An empty table
    gives an empty result.
    """

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    rows = stored(docs.select(F.col(id_col).alias("id"), content_key(F.col(text_col)).alias("content"),
                              prints_of(F.col(text_col)).alias("print")), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, distance))
    prints = prints.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    firsts = prints.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(prints.join(firsts, "root").select("print", "root", "component_id"), "fingerprint-groups")
    return rows.join(groups, "print").select(F.col("id").alias(id_col), "content", "print", "root", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words_per_shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_groups`: the one with the smallest id.

    Of versions under one id, the one with the smallest content hash stays.
    """
    groups = stored(near_groups(docs, id_col, text_col, words_per_shingle, distance), "near-groups")
    first = groups.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min("content").alias("stays"))
    judged = groups.join(stored(first, "near-group-firsts"), "root")
    kept = F.col(id_col).eqNullSafe(F.col("component_id")) & (F.col("content") == F.col("stays"))
    return keep_winners(docs, judged.select(F.col(id_col).alias("id"), "content", kept.alias("kept")), id_col, text_col)
