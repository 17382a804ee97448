"""Byte-level BPE over texts of any length, as a reduction over a tree of text halves.

Encodings of neighbouring pieces form a monoid: two are joined by encoding only
a window around their boundary again. The window grows until both of its ends
lie where a word character is followed by white space or a stop. No token crosses such a
place and what stands behind it has no say in how the text before it is split, so the
tokens outside the window are those of the whole text. Decoding concatenates the
tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the rank files' tokenizers split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 10
# Marks that end a word in the split pattern; scripts without spaces have these.
STOPS = " \n\t\r,.;:!?。、，！？；："
WINDOW_CHARS = 32


class TreeBpe:
    """Encodes texts to token ids and back by a rank file: a line per token with its base64 bytes and its rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.coder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf_chars:
            return self.coder.decode_bytes(ids.tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2:])

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self.coder.encode_ordinary(text), "<u4")

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf_chars:
            return self._leaf(text[start:end])
        middle = (start + end) // 2
        return self._join(text, (start, middle, end), self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, span: tuple[int, int, int], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The encoding of text[start:end] from those of its two parts."""
        start, middle, end = span
        reach, a, b = WINDOW_CHARS, None, None
        while a is None or b is None:
            low, high = max(start, middle - reach), min(end, middle + reach)
            a = next((i for i in range(middle - 1, low, -1) if _settled(text, i)), start if low == start else None)
            b = next((i for i in range(middle + 1, high) if _settled(text, i)), end if high == end else None)
            reach *= 2
        before = self._tokens_of(left[::-1], len(text[a:middle].encode()))
        after = self._tokens_of(right, len(text[middle:b].encode()))
        return np.concatenate([left[: len(left) - before], self._leaf(text[a:b]), right[after:]])

    def _tokens_of(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ids make up ``size`` bytes."""
        n = 0
        while size > 0:
            size -= len(self.coder.decode_single_token_bytes(int(ids[n])))
            n += 1
        return n


def _settled(text: str, i: int) -> bool:
    return text[i] in STOPS and text[i - 1].isalnum()


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "token_ids",
           decoded_col: str | None = None) -> DataFrame:
    """``docs`` with each whole text's token ids, and optionally the bytes that they decode to.

    Ids are a binary column of little-endian unsigned 32-bit integers, in which
    20,000-word texts stay small. A null text counts as empty and has no
    tokens. Columns of ``docs`` with the same names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a tokenizer file, about 1 MB

    @F.pandas_udf("ids binary, bytes binary")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = TreeBpe(shared.value)
        for texts in batches:
            ids = [bpe.encode(text or "") for text in texts]
            yield pd.DataFrame({"ids": [i.tobytes() for i in ids],
                                "bytes": [bpe.decode(i) if decoded_col else b"" for i in ids]})

    whole = f"coded {text_col}"
    added = {ids_col: "ids"} | ({decoded_col: "bytes"} if decoded_col else {})
    return docs.withColumn(whole, coded(text_col)).withColumns({c: F.col(f"`{whole}`")[f] for c, f in added.items()}).drop(whole)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
