"""Groups of texts whose word n-gram sets are similar (Jaccard), by a prefix-tree join.

Candidates: hashes order a text's n-grams, and ranges of hashes cut the
set into segments. Two similar sets differ in so few n-grams that many
segments are the same in both. Texts of whose segments enough are found in others
and that share one of their rarer ones, directly or over others, meet in one join.

Join: the sets are put into a tree, rarest n-grams first. Going down the tree,
the overlap with every other set is counted once for all sets below a node, and
a set is given up once the n-grams it has missed leave too few to be similar.
Equal sets are joined once, under the smallest document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.storage import stored

# Segment tables are per size band, as only sets of like size can be similar.
BAND_GROWTH = 1.6
# (largest set, n-grams in a segment): so few that the segments of a set outnumber the differences it may have.
SEGMENT_NGRAMS = ((16, 1), (128, 2), (math.inf, 4))
# Most n-grams and sets that one side of a join holds; larger groups are joined in pairs of parts.
PART_NGRAMS, PART_SETS = 1 << 22, 1 << 14
KNOWN_WORDS = 1 << 20
KNOWN_SETS = 1 << 18
# 2,048 bitmaps of 4 KB, the size that Spark's bitmap functions use.
BITMAPS, BITS = 2048, 32768


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def _mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A second hash of 64-bit hashes."""
    x = (x ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def ngram_hashes(text: str | None, size: int, words: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's different word n-grams; a shorter text is one n-gram, and one without words has none."""
    found = (text or "").encode().lower().split()  # on bytes both act on ASCII characters only
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter((words[w] for w in found), np.uint64, len(found))
    size = min(size, len(found))
    grams = np.zeros(len(found) - size + 1, np.uint64)
    for i in range(size):
        grams = (grams + hashes[i:len(found) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(_mixed(grams))


def most_differences(size: int, other: int, percent: int) -> int:
    """How many n-grams at most are in one of two similar sets only."""
    return (size + other) * (100 - percent) // (100 + percent)


def least_overlap(sizes, percent: int):
    """Common n-grams that similar sets need, given the sum of their sizes."""
    return -(-percent * sizes // (100 + percent))


def segments(grams: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of a set's segments, and how many of them any similar but different set has at least too.

    A difference changes one segment at most. Sets that may have partners in
    the next size band give segments for that one as well.
    """
    n, found, shared = grams.size, [], []
    largest = 100 * n // percent
    if largest == n:  # only an equal set is similar
        return np.empty(0, np.uint64), 0
    band = lambda size: int(np.log(size) / np.log(BAND_GROWTH))
    for b in {band(n), band(largest)}:
        end = int(BAND_GROWTH ** (b + 1)) + 1
        table = np.uint64(end // next(ngrams for most, ngrams in SEGMENT_NGRAMS if end <= most))
        cells = _mixed(grams, b + 1)
        if table < end:
            at = ((grams >> np.uint64(32)) * table) >> np.uint64(32)
            cells = _mixed(np.add.reduceat(cells, np.flatnonzero(np.r_[True, at[1:] != at[:-1]])))
        found.append(cells)
        shared.append(max(1, cells.size - most_differences(n, min(largest, end), percent)))
    return np.concatenate(found), min(shared)


class PrefixTreeJoin:
    """Links between similar sets, as far as they are needed to connect all sets that similar pairs connect."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([s.size for s in sets])
        self.percent = percent
        grams, places, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(grams.size, np.int64)
        rank[np.argsort(uses, kind="stable")] = np.arange(grams.size)
        shared = uses[places] > 1  # an n-gram of one set only is missed by all others
        ranked, owner = rank[places[shared]], np.repeat(np.arange(len(sets)), self.sizes)[shared]
        order = np.lexsort((ranked, owner))
        self.paths = np.split(ranked[order], np.searchsorted(owner, np.arange(1, len(sets))))
        order = np.argsort(ranked, kind="stable")
        self.holders = owner[order]
        self.first = np.searchsorted(ranked[order], np.arange(grams.size + 1))
        self.marked = np.zeros(grams.size, np.int64)
        self.missed = self.sizes - np.array([p.size for p in self.paths])
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def _may_miss(self, sets: np.ndarray, others: np.ndarray | slice) -> np.ndarray:
        """How many n-grams of ``sets`` similar ``others`` may lack."""
        return self.sizes[sets] - least_overlap(self.sizes[sets] + self.sizes[others], self.percent)

    def _overlap(self, ranks: np.ndarray) -> np.ndarray:
        """Per set, how many of these n-grams it holds."""
        held = [self.holders[self.first[r]:self.first[r + 1]] for r in ranks]
        return np.bincount(np.concatenate(held), minlength=self.sizes.size) if held else np.zeros(self.sizes.size, np.int64)

    def run(self) -> list[tuple[int, int]]:
        """(index, index) of linked sets.

        The set that shares most of its n-grams is compared first. What it is
        connected with needs no comparison of its own: of two unconnected sets
        at least one goes through the tree.
        """
        hub = int(np.argmin(self.missed / self.sizes))
        self._match(hub, np.arange(self.sizes.size), np.zeros(self.sizes.size, np.int64), 0)
        # A set that lacks too many n-grams of its own can have no partner: the most alike has one n-gram less or more.
        able = np.flatnonzero(self.missed <= most_differences(self.sizes, 100 * self.sizes // self.percent, self.percent))
        order = np.array(sorted(able, key=lambda i: self.paths[i].astype(">i8").tobytes()), np.int64)
        stack = [(order, np.arange(self.sizes.size), np.zeros(self.sizes.size, np.int64), 0)]
        while stack:
            below, others, overlap, depth = stack.pop()
            below = below[self.group[below] != self.group[hub]]
            if below.size < 2:
                for i in below:
                    self._match(i, others, overlap, depth)
                continue
            first, last = self.paths[below[0]], self.paths[below[-1]]  # in order, so all share what these two do
            shorter = min(first.size, last.size)
            differ = np.flatnonzero(first[depth:shorter] != last[depth:shorter])
            branch = depth + int(differ[0]) if differ.size else shorter
            overlap = overlap + self._overlap(first[depth:branch])[others]
            spare = max((self._may_miss(i, others).max(initial=-1) - self.missed[i] for i in below), default=-1)
            near = branch - overlap <= spare
            others, overlap = others[near], overlap[near]
            nexts = np.array([self.paths[i][branch] if self.paths[i].size > branch else -1 for i in below])
            for child in np.split(below, np.flatnonzero(np.diff(nexts)) + 1):
                if self.paths[child[0]].size > branch:
                    stack.append((child, others, overlap, branch))
                else:
                    for i in child:
                        self._match(i, others, overlap, branch)
        return self.links

    def _match(self, i: int, others: np.ndarray, overlap: np.ndarray, depth: int) -> None:
        """Link set ``i`` with those of ``others`` that are similar, given their overlap with its path up to ``depth``."""
        path = self.paths[i]
        spare = self._may_miss(i, others) - self.missed[i]
        near = (self.group[others] != self.group[i]) & (depth - overlap <= spare) & (
            least_overlap(self.sizes[i] + self.sizes[others], self.percent) <= np.minimum(self.sizes[i], self.sizes[others]))
        if not near.any():
            return
        others, overlap, spare = others[near], overlap[near], spare[near]
        end = min(path.size, max(depth, int(spare.max()) + 1))  # whoever holds none of these misses too many
        overlap = overlap + self._overlap(path[depth:end])[others]
        others = others[end - overlap <= spare]
        if not others.size:
            return
        self.marked[path] = 1
        lengths = np.array([self.paths[o].size for o in others])
        hits = np.r_[0, self.marked[np.concatenate([self.paths[o] for o in others])].cumsum()]
        ends = lengths.cumsum()
        self.marked[path] = 0
        similar = others[hits[ends] - hits[ends - lengths] >= least_overlap(self.sizes[i] + self.sizes[others], self.percent)]
        if similar.size:
            self.links += [(i, int(o)) for o in similar]
            self.group[np.isin(self.group, self.group[similar])] = self.group[i]


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """(node, root) of documents of whose segments enough are shared, and that share a rare one directly or over others.

    Two similar sets share at least ``need`` segments. If a set's shared segments are put in one order for all sets, the
    first that it has in common with a similar one has at most all but ``need`` of them before it. Rarest first, a
    passage that many texts quote joins none that are otherwise different.
    """
    rows = sets.select("id", "need", F.explode("segments").alias("segment"))
    same = Window.partitionBy("segment")
    rows = rows.select("id", "need", F.min("id").over(same).alias("first"), F.max("id").over(same).alias("last"),
                       F.count("*").over(same).alias("holders")).filter("first < last")
    alike = rows.groupBy("id", "need", "holders", "first").agg(F.count("*").alias("shared"))  # equal in the order
    one = Window.partitionBy("id", "need")
    before = F.sum("shared").over(one.orderBy("holders", "first")) - F.col("shared")
    able = alike.select("id", "first", before.alias("before"), (F.sum("shared").over(one) - F.col("need")).alias("spare"))
    return connected_components(able.filter("before <= spare").select(F.col("id").alias("a"), F.col("first").alias("b")))


def _possible(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` without most of those whose id is not in ``ids``, so that few texts are shuffled.

    ``ids`` passes as bitmaps of 8 MB at most. With very many ids they let all rows through.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(BITMAPS * BITS))
    bitmaps = ids.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / BITS).alias("bitmap")).agg(
        F.bitmap_construct_agg(F.col("slot") % BITS).alias("bits"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (F.floor(slot % BITS / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    marked = docs.join(F.broadcast(bitmaps), F.floor(slot / BITS) == F.col("bitmap"))
    return marked.filter(F.getbit(byte.cast("int"), (slot % 8).cast("int")) == 1).select(docs.columns)


def _joined(ngram_words: int, percent: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, key, ids, sets = WordHashes(), None, [], []

        def found():
            pairs = PrefixTreeJoin(sets, percent).run() if len(sets) > 1 else []
            return pd.DataFrame([(ids[a], ids[b]) for a, b in pairs], columns=["a", "b"])

        for batch in batches:
            for root, one, other, doc, text in batch.itertuples(index=False, name=None):
                if (root, one, other) != key:
                    if len(sets) > 1:
                        yield found()
                    key, ids, sets = (root, one, other), [], []
                ids.append(doc)
                sets.append(ngram_hashes(text, ngram_words, words))
        yield found()

    return links


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram_words: int = 4, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: id, ``n_ngrams`` and ``component_id``, the smallest id it reaches over links.

    Two texts are linked if their sets of word n-grams share ``percent`` of all
    n-grams in them. Words are split at ASCII white space and compared without
    regard to the case of A to Z. A text of fewer words is one n-gram. Null texts and
    texts without words have no n-gram and are linked with nothing. Rows
    without an id have a null ``component_id`` and link nothing. Ids should be
    unique; of rows that repeat one, each is linked by its own text. An empty table gives an
    empty result. N-grams count as equal if their 64-bit hashes are.
    A similar pair is missed only if hashing puts nearly all of its n-grams into very few segments.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = WordHashes(), set()
        for batch in batches:
            sizes, names, needs, cut = [], [], [], []
            for i, text in zip(batch["id"], batch["text"]):
                grams = ngram_hashes(text.as_py(), ngram_words, words)
                sizes.append(grams.size)
                names.append(xxhash.xxh3_128_digest(grams))
                new = i.is_valid and names[-1] not in seen  # of equal sets, the first in a task speaks for all
                found, need = segments(grams if new else grams[:0], percent)
                cut.append(found)
                needs.append(need)
                if len(seen) >= KNOWN_SETS:
                    seen.clear()
                seen.add(names[-1])
            name = np.frombuffer(b"".join(names), np.int64).reshape(-1, 2)
            ends = pa.array(np.r_[0, np.cumsum([c.size for c in cut])].astype(np.int32))
            values = pa.array(np.concatenate([*cut, np.empty(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(name[:, 0]), pa.array(name[:, 1]), pa.array(needs, pa.int32()),
                 pa.ListArray.from_arrays(ends, values)], ["id", "n_ngrams", "set_a", "set_b", "need", "segments"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInArrow(summaries, f"id {kind}, n_ngrams long, set_a long, set_b long, need int, segments array<long>"), "ngram-sets")
    name = ["set_a", "set_b"]
    firsts = stored(rows.filter("n_ngrams > 0 AND id IS NOT NULL").groupBy(*name).agg(
        F.min("id").alias("first_id"), F.first("n_ngrams").alias("n_ngrams")), "distinct-sets")
    groups = _candidate_groups(rows).join(rows.select("id", *name), F.col("node") == F.col("id")).select("root", *name).distinct()
    groups = stored(groups.join(firsts, name).select(F.col("first_id").alias("id"), "n_ngrams", "root"), "join-groups")

    parts = groups.groupBy("root").agg(F.count("*").alias("sets"), F.sum("n_ngrams").alias("ngrams")).filter("sets > 1").select(
        "root", F.ceil(F.col("ngrams") / PART_NGRAMS + F.col("sets") / PART_SETS).alias("parts"))
    # Every pair of parts of a group meets in one task.
    placed = groups.join(stored(parts, "join-parts"), "root")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    placed = stored(placed.select("root", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "id"), "join-places")
    met = ["root", "one", "other"]
    joined = _possible(texts, placed).join(placed, "id").select(*met, "id", "text").repartition(*met).sortWithinPartitions(*met)
    roots = connected_components(joined.mapInPandas(_joined(ngram_words, percent), f"a {kind}, b {kind}"))
    components = stored(firsts.join(roots, F.col("first_id") == F.col("node"), "left").select(
        *name, F.coalesce("root", "first_id").alias("component")), "ngram-components")
    found = rows.select("id", "n_ngrams", *name).join(components, name, "left")
    component = F.when(F.col("n_ngrams") == 0, F.col("id")).when(F.col("id").isNotNull(), F.col("component"))
    return found.select(F.col("id").alias(id_col), "n_ngrams", component.alias("component_id"))
