"""How many tokens a unigram tokenizer makes of each text, without making them.

An Aho-Corasick automaton lists all vocabulary pieces in a word in one pass. Dynamic
programming over their ends carries only the best score and the number of
pieces of the best path. Of equally good paths the one whose last piece starts
earliest wins, which is how unigram tokenizers break ties.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# How far a character outside the vocabulary scores below the worst piece.
UNKNOWN_PENALTY = 10.0
# Counts of words seen before that a task remembers; words repeat a lot.
REMEMBERED = 1 << 19


def read_pieces(model_file: bytes) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model and their scores."""
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not special(i)]


class TokenCounter:
    """Counts a text's tokens; a character outside the vocabulary takes one per UTF-8 byte."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        # Words can be counted one by one unless a piece goes on past the end of a word.
        joined = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.words = re.compile(r"(?s).+" if joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.seen: dict[str, int] = {}

    def count(self, text: str) -> int:
        total = 0
        for word in self.words.findall(SPACE + text.replace(" ", SPACE)) if text else ():
            n = self.seen.get(word)
            if n is None:
                if len(self.seen) >= REMEMBERED:
                    self.seen.clear()
                n = self.seen[word] = self._best_path(word)
            total += n
        return total

    def _best_path(self, word: str) -> int:
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, piece in self.pieces.iter(word):
            found[last].append(piece)
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(found, 1):
            best, n = float("-inf"), 0
            for size, score in pieces:  # longest first: of equal scores the earliest start stays
                if scores[end - size] + score > best:
                    best, n = scores[end - size] + score, counts[end - size] + 1
            if not pieces or pieces[-1][0] > 1:  # the last character is no piece
                if scores[-1] + self.unknown > best:
                    best, n = scores[-1] + self.unknown, counts[-1] + len(word[end - 1].encode())
            scores.append(best)
            counts.append(n)
        return counts[-1]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; null and empty texts have none.

    A column of ``docs`` named like ``count_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)  # a tokenizer's vocabulary

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text or "") for text in texts], dtype="int64")

    return docs.withColumn(count_col, counted(text_col))
