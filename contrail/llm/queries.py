"""The training-data operations applied to the ``documents`` and ``pages`` tables.

Each function takes (spark, tables_dir) and returns its operation's result for the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (
    byte_bpe,
    exact_copies,
    licences,
    line_quality,
    ngram_join,
    personal_data,
    simhash,
    source_mix,
    toxicity,
    unigram_counts,
    url_rules,
)
from contrail.llm.storage import hashed_sample
from contrail.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's file, by default from the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts and the document that stays for each."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    found = exact_copies.find_copies(read_table(spark, tables_dir, "documents"), carry={"text_sha256": digest})
    return found.select("doc_id", "keep_id", F.col("group_size").cast("long").alias("group_size"), "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that near-duplicates form."""
    found = simhash.near_groups(read_table(spark, tables_dir, "documents"), words_per_shingle=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are at least 85 % the same."""
    found = ngram_join.similar_groups(read_table(spark, tables_dir, "documents"), ngram_words=4, percent=85)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def line_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether the quality rules keep it."""
    judged = line_quality.judge(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of every document, and a round trip back to its bytes, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = byte_bpe.encode(docs, ranks, ids_col="ids", decoded_col="decoded")
    return coded.select("doc_id", byte_bpe.token_count(F.col("ids")).alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    plan = source_mix.mix_plan(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), budget=1.5, repeats=2)
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by prefix rules first and then by patterns of unwanted sites."""
    prefixes = [url_rules.prefix_rule(*r) for r in (
        ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
        ("com", "/fr/", "allow"), ("com", "/de/", "block"))]
    judged = url_rules.judge_urls(read_table(spark, tables_dir, "pages"), [*prefixes, *url_rules.UNWANTED])
    named = F.when(F.col("rule").isin([r.name for r in prefixes]), F.col("rule"))
    return judged.select("page_id", "host", "path", named.alias("rule"), "verdict", F.col("rule").alias("reason"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    found = licences.find_licences(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "licences", "licence_sentences")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens that a unigram tokenizer with a 32,000-piece vocabulary makes of each document."""
    pieces = unigram_counts.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return unigram_counts.count_tokens(docs, pieces).select("doc_id", "n_tokens")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from at most 10,000 labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = toxicity.labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic", most=10_000)
    texts = sample["text"].tolist()
    model = toxicity.fit(texts, toxicity.severity_grades(texts, sample["label"].to_numpy(bool)))
    graded = toxicity.grade(docs, model)
    return graded.select("doc_id", "severity", "grade", (F.col("grade") >= 1).alias("toxic"))


def document_personal_data(spark: SparkSession, tables_dir: str, training_texts: int = 1000) -> DataFrame:
    """Personal data in every document. Counts and the digest cover what the exact rules find, ``spans`` all of it.

    The tagger is trained on pieces of at most ``training_texts`` documents; all documents are searched.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    sample = hashed_sample(docs.filter("text <> ''"), "doc_id", most=training_texts).select("text").toPandas()
    model = personal_data.fit(personal_data.labelled_examples(sample["text"].tolist()))
    found = personal_data.find_personal_data(docs, model)
    exact = F.filter("personal_data", lambda s: s["by_rule"])
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(line(exact), 256).alias("base_sha256"),
                        line(F.col("personal_data")).alias("spans"))
