"""Byte-level BPE against tiktoken, and unigram token counts against a unigram tokenizer."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

import corpus_pipeline
from contrail.llm import byte_bpe, unigram_counts

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = FOLDER / "byte_bpe_multi_50k.tiktoken"
PIECES = FOLDER / "piece_bpe_32k.model"

PARTS = ["the ", "water", "'s", "  ", "\n\n", "\t", " 12", "345", "...", "!?", "é", "Straße ", "東京", "🙂", "\u3000", "\x1c", "a", "I'll ", "\xa0", " <|endoftext|>", "。", ", ", ".", "'", "٣", "²"]


def _texts():
    random.seed(4)
    return ["", " ", "a", "   ", "x" * 700, " " * 700, "ab " * 300, "7" * 500, "é" * 300] + [
        "".join(random.choices(PARTS, k=random.randrange(1, 300))) for _ in range(150)]


@pytest.mark.parametrize("leaf", [16, 100, 1 << 14])
def test_tree_encoding_equals_one_pass(leaf):
    bpe = byte_bpe.TreeBpe(RANKS.read_bytes(), leaf_chars=leaf)
    for text in _texts():
        ids = bpe.encode(text)
        assert ids.tolist() == bpe.coder.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_encoded_table(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Water, water.", "x"), (3, "Water, water.", "x"), (None, "Straße " * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = byte_bpe.encode(docs, RANKS.read_bytes(), decoded_col="back").collect()
    assert len(got) == 5 and all(bytes(r.back) == (r.text or "").encode() for r in got)
    assert [len(r.token_ids) for r in got if r.doc_id in (1, 2)] == [0, 0]
    assert np.frombuffer(got[2].token_ids, "<u4").size == len(got[2].token_ids) // 4 > 0
    assert byte_bpe.encode(docs.limit(0), RANKS.read_bytes()).count() == 0


def test_pipeline_fails_where_ids_do_not_decode_to_the_text(spark):
    coded = spark.createDataFrame([(1, "Water", b"Water", b"1234"), (2, None, b"", b"")], "doc_id long, text string, decoded binary, token_ids binary")
    assert [bytes(r.token_ids) for r in corpus_pipeline.checked_ids(coded).orderBy("doc_id").collect()] == [b"1234", b""]
    with pytest.raises(Exception, match="do not decode to the text of document 1"):
        corpus_pipeline.checked_ids(coded.filter("doc_id = 1").withColumn("decoded", F.lit(b"Wine"))).collect()


def test_counts_equal_the_tokenizers_own():
    pieces = unigram_counts.read_pieces(PIECES.read_bytes())
    in_bytes = [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *in_bytes, *pieces], unk_id=0, byte_fallback=True))
    counter = unigram_counts.TokenCounter(pieces)
    for text in filter(None, _texts()):
        assert counter.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), repr(text[:80])


def test_ties_go_to_the_piece_that_starts_first():
    """Two paths of equal score: one piece and three, or two and two."""
    counter = unigram_counts.TokenCounter([("▁", 0.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("abb", -3.0)])
    assert counter.count("ab") == 2 and counter.count("abb") == 2 and counter.count("bab") == 3
    assert counter.count("é") == 1 + 2 and counter.count("") == 0


def test_counted_table(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Water", "x"), (3, "Water", "x")], "doc_id long, text string, n_tokens string")
    pieces = unigram_counts.read_pieces(PIECES.read_bytes())
    assert [r.n_tokens for r in unigram_counts.count_tokens(docs, pieces).orderBy("doc_id").collect()][:2] == [0, 0]
    assert unigram_counts.count_tokens(docs.limit(0), pieces).count() == 0
