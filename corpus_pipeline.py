"""From raw documents to tokenised training data, in five stages.

Every stage is written as Parquet and read again as the next one's input:
texts of low quality go, then exact copies, then near copies; the sources are
mixed to their target weights, and the mix is encoded to token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import byte_bpe, exact_copies, line_quality, simhash, source_mix
from contrail.llm.queries import tokenizer_file
from contrail.llm.storage import stored
from contrail.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejected documents go; the others lose their failing lines, and ``n_chars`` follows."""
    clean = line_quality.clean(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each different text stays, the one with the largest id."""
    return exact_copies.drop_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays: fingerprints of three-word shingles, three bits apart at most."""
    return simhash.drop_near_copies(docs, words_per_shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources weigh 5, 2 and 1 in turn and make up 1.5 times the words there are; no document comes more than twice."""
    return source_mix.mix(docs, weights=(5, 2, 1), budget=1.5, repeats=2)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source, n_tokens and token_ids (little-endian unsigned 32-bit integers) of the mix, in its order.

    The ids are decoded again, and the run fails if a text does not come back byte for byte.
    """
    coded = byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), decoded_col="decoded")
    return checked_ids(coded).select("doc_id", "lang", "source", byte_bpe.token_count(F.col("token_ids")).alias("n_tokens"), "token_ids")


def checked_ids(coded: DataFrame) -> DataFrame:
    """``coded`` as it is; reading ``token_ids`` fails where ``decoded`` differs from the text's bytes."""
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    lost = F.raise_error(F.concat(F.lit("token ids do not decode to the text of document "), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))))
    return coded.withColumn("token_ids", F.when(same, F.col("token_ids")).otherwise(lost.cast("binary")))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenised mix of the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
