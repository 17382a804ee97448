"""Topic models (latent Dirichlet allocation) fitted per group of documents.

Each group gets its own vocabulary and its own model. Term counts become
sparse vectors by joins and aggregations, written once to the shared folder by
group, so a fit reads its own group's vectors only and no vocabulary
reaches the driver. A fit is a distributed Spark job (expectation-maximisation
over the document-term graph, checkpointed in the shared folder); a small
thread pool runs a few at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, DistributedLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.terms import vocabulary
from contrail.session import checkpointed, run_dir

SEED = 11
# What EM adds by default to every count: 50 over a document's topics together, 0.1 to each term of a topic.
DOCUMENT_SMOOTHING, TOPIC_SMOOTHING = 50.0, 0.1
# How Parquet holds a vector column: type 0 is a sparse vector.
VECTOR_FIELDS = "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
VECTOR_SCHEMA = T.StructType([T.StructField("features", VectorUDT()), T.StructField("group_no", T.IntegerType())])


@dataclass
class GroupTopics:
    """Top terms per topic of one group's model, and its fit statistics."""

    key: str
    topics: DataFrame
    stats: dict
    weights: DataFrame | None = None


def write_vectors(docs: DataFrame, vocab: DataFrame, group_col: str) -> str:
    """Write each document's term counts as a sparse vector, in a folder per ``group_no`` of ``vocab``.

    ``docs`` has ``doc``, ``group_col`` and ``terms``; documents without terms get no vector.
    """
    counts = docs.select("doc", group_col, F.explode("terms").alias("term")).groupBy("doc", group_col, "term").agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    rows = counts.join(vocab.select(group_col, "term", "term_id", "group_no", "size"), [group_col, "term"])
    cells = rows.groupBy("doc", "group_no", "size").agg(F.sort_array(F.collect_list(F.struct("term_id", "n"))).alias("cells"))
    vectors = cells.select(
        F.struct(F.lit(0).cast("tinyint"), F.col("size").cast("int"), F.col("cells.term_id"), F.col("cells.n")).cast(
            VECTOR_FIELDS).alias("features"), "group_no")
    path = run_dir(docs.sparkSession, "term-vectors")
    vectors.write.partitionBy("group_no").parquet(path)
    return path


def fit_group(vectors: DataFrame, vocab: DataFrame, key: str, stats: dict, k: int = 10, max_iter: int = 10,
              top_n: int = 10, optimizer: str = "em", seed: int = SEED, keep_weights: bool = False) -> GroupTopics:
    """Fit one topic model on ``vectors`` (column ``features``), numbered by ``vocab`` (``term``, ``term_id``).

    EM uses document concentration 50 / k + 1 and topic concentration 1.1
    by default. Returns the ``top_n`` heaviest terms of each topic as
    ``(topic, rank, term, weight)`` and adds the corpus log-likelihood and
    per-token log perplexity to ``stats`` (for EM, the training log-likelihood
    of the observed tokens, computed without collecting the topic matrix).
    With ``keep_weights`` (EM only), ``weights`` has every term's weight in each topic.
    """
    corpus = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    model = LDA(k=k, maxIter=max_iter, optimizer=optimizer, seed=seed, featuresCol="features").fit(corpus)
    described = model.describeTopics(top_n)
    topics = described.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("rank", "tw"),
    ).select("topic", F.col("rank").cast("int").alias("rank"), F.col("tw.termIndices").alias("term_id"),
             F.col("tw.termWeights").alias("weight"))
    topics = topics.join(vocab.select("term_id", "term"), "term_id").select("topic", "rank", "term", "weight")
    if model.isDistributed():
        # Computed on the distributed document-term graph; converting the model
        # to a local one would bring the k x V topic matrix to the driver.
        ll = float(model.trainingLogLikelihood())
        fit = {"log_likelihood": ll, "log_perplexity": -ll / stats["tokens"]}
    else:
        fit = {"log_likelihood": float(model.logLikelihood(corpus)), "log_perplexity": float(model.logPerplexity(corpus))}
    # Written to the shared folder: the table outlives the fit's cached corpus and graph.
    topics = checkpointed(topics)
    weights = term_weights(model, vocab) if keep_weights else None
    corpus.unpersist()
    return GroupTopics(key, topics, stats | fit, weights)


def term_weights(model: DistributedLDAModel, vocab: DataFrame) -> DataFrame:
    """(term, weights): the chance of the term in each topic of an EM model.

    The model is saved and its term table read back, so the topic matrix never
    reaches the driver. A saved model holds a term's counts per topic under the
    negative of its number, and the totals per topic apart.
    """
    spark = vocab.sparkSession
    path = run_dir(spark, "topic-model")
    model.save(path)
    saved = lambda name: spark.read.parquet(f"{path}/oldModel/data/{name}")
    totals = saved("globalTopicTotals").first()[0].toArray().tolist()
    sizes = F.array(*[F.lit(t + TOPIC_SMOOTHING * model.vocabSize()) for t in totals])
    counts = saved("topicCounts").filter("id < 0").select((-F.col("id") - 1).alias("term_id"), vector_to_array("topicWeights").alias("counts"))
    weights = F.zip_with("counts", sizes, lambda n, size: (n + TOPIC_SMOOTHING) / size)
    return counts.join(vocab.select("term_id", "term"), "term_id").select("term", weights.alias("weights"))


def infer_shares(docs: DataFrame, weights: DataFrame, group_col: str, k: int, rounds: int = 50) -> DataFrame:
    """(doc, shares): the share of each topic in every document, given the fixed topics of its group.

    ``docs`` has ``doc``, ``group_col`` and ``terms``; ``weights`` has ``group_col``, ``term`` and ``weights``. Shares
    follow from the document's term counts alone, by the update that the models are
    fitted with: terms are divided among topics, and topics gain by the terms they get.
    Documents without a known term are left out.
    """

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["found"]
            sizes = lists.value_lengths().to_numpy()
            if not sizes.size:
                continue
            starts, doc = np.r_[0, sizes.cumsum()[:-1]], np.repeat(np.arange(sizes.size), sizes)
            found = lists.flatten()
            n = found.field("n").to_numpy(zero_copy_only=False)[:, None]
            chance = found.field("weights").flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
            shares = np.full((sizes.size, k), 1 / k)
            for _ in range(rounds):
                parts = chance * shares[doc]
                gained = np.add.reduceat(n * parts / parts.sum(1, keepdims=True), starts) + DOCUMENT_SMOOTHING / k
                shares = gained / gained.sum(1, keepdims=True)
            ends = pa.array(np.arange(0, shares.size + 1, k, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))], ["doc", "shares"])

    counts = docs.select("doc", group_col, F.explode("terms").alias("term")).groupBy("doc", group_col, "term").agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    known = counts.join(weights, [group_col, "term"])
    found = known.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("term", "n", "weights"))).alias("found"))
    return found.mapInArrow(divide, "doc long, shares array<double>")


def fit_groups(docs: DataFrame, group_col: str, k: int = 10, max_iter: int = 10, top_n: int = 10,
               parallelism: int = 4, **kw) -> list[GroupTopics]:
    """Fit one model per value of ``group_col``; ``docs`` has ``group_col`` and ``terms``.

    Vocabularies hold every term of a group, numbered by descending count,
    ties by term. Groups without terms get no model. Only one row per group,
    with its counts, is collected.
    """
    docs = checkpointed(docs.select(F.monotonically_increasing_id().alias("doc"), group_col, "terms"))
    vocab = vocabulary(docs, "terms", group_cols=group_col)
    sizes = vocab.groupBy(group_col).agg(F.count(F.lit(1)).alias("size"), F.sum("term_count").alias("tokens"))
    documents = docs.groupBy(group_col).agg(F.count(F.lit(1)).alias("documents"))
    groups = sizes.join(documents, group_col).orderBy(group_col).collect()
    if not groups:
        return []
    numbers = docs.sparkSession.createDataFrame(
        [(g[group_col], i, g["size"]) for i, g in enumerate(groups)],
        T.StructType([docs.schema[group_col], T.StructField("group_no", T.IntegerType()), T.StructField("size", T.LongType())]))
    vocab = checkpointed(vocab.join(numbers, group_col))
    path = write_vectors(docs, vocab, group_col)

    def one(numbered):
        i, g = numbered
        mine = F.col("group_no") == i
        stats = {"documents": g["documents"], "tokens": g["tokens"], "vocabulary": g["size"]}
        vectors = docs.sparkSession.read.schema(VECTOR_SCHEMA).parquet(path).filter(mine).select("features")
        return fit_group(vectors, vocab.filter(mine), g[group_col], stats, k=k, max_iter=max_iter, top_n=top_n, **kw)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(one, enumerate(groups)))


def topics_table(results: list[GroupTopics], group_col: str) -> DataFrame | None:
    """Union of the groups' topic tables with the group value as a column."""
    parts = [r.topics.select(F.lit(r.key).alias(group_col), "*") for r in results]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
