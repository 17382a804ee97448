"""Tokenizers and text measures, written as Spark column expressions.

Everything here compiles to JVM expressions (``split``, ``filter``,
``regexp_extract_all``), so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters the topic tokenizer splits at: space, tab, LF, vertical tab, form feed, CR.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# The classifiers' tokenizer splits at every character outside ASCII word characters.
NON_WORD = "[^A-Za-z0-9_]"

# Stop list of the topic models: the common English words that are long enough to be terms.
TOPIC_STOP_WORDS = (
    "able", "about", "across", "after", "almost", "also", "among", "because", "been", "cannot", "could", "dear", "does",
    "either", "else", "ever", "every", "from", "have", "hers", "however", "into", "just", "least", "like", "likely",
    "might", "most", "must", "neither", "often", "only", "other", "rather", "said", "says", "should", "since", "some",
    "than", "that", "their", "them", "then", "there", "these", "they", "this", "twas", "wants", "were", "what", "when",
    "where", "which", "while", "whom", "will", "with", "would", "your",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_terms(text: str | Column = "text", stop_words=TOPIC_STOP_WORDS, min_length: int = 4) -> Column:
    """Terms the topic models use.

    The text is lower-cased (Unicode rules) and split at each ASCII whitespace
    character. A piece is kept when it has at least ``min_length`` characters,
    consists only of Unicode letters and is not a stop word. ``crew.`` and
    ``flight_12`` are dropped rather than trimmed. Order and repeats are kept.
    """
    pieces = F.split(F.lower(_col(text)), ASCII_WHITESPACE)
    stops = list(stop_words)
    return F.filter(
        pieces,
        lambda t: (F.length(t) >= F.lit(min_length)) & t.rlike("\\A\\p{L}+\\z") & ~t.isin(stops),
    )


def word_tokens(text: str | Column = "text") -> Column:
    """The classifiers' tokens: lower-cased text split outside ``[A-Za-z0-9_]``, empty pieces dropped.

    Non-ASCII letters split words, so ``Café`` gives ``caf``.
    """
    return F.filter(F.split(F.lower(_col(text)), NON_WORD), lambda t: t != F.lit(""))


def english_stop_words() -> list[str]:
    """Spark's standard English stop-word list (181 words, including ``no`` and ``not``)."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def remove_words(tokens: str | Column, words) -> Column:
    """Drop the given words from a token array, keeping order and repeats."""
    words = list(words)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def hashtags(text: str | Column = "text") -> Column:
    """Hashtags, lower-cased and without ``#``.

    A hashtag is ``#`` and a greedy run of Unicode letters, digits and
    underscores; the ``#`` starts the text or follows a character that is not
    one of those.
    """
    pattern = "(?<![\\p{L}\\p{Nd}_])#([\\p{L}\\p{Nd}_]+)"
    return F.transform(F.regexp_extract_all(_col(text), F.lit(pattern), 1), lambda t: F.lower(t))


def mentions(text: str | Column = "text") -> Column:
    """Addressed accounts, lower-cased and without ``@``.

    A mention is ``@`` and a greedy run of ASCII letters, digits and
    underscores, at the start of the text or after another character.
    """
    pattern = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
    return F.transform(F.regexp_extract_all(_col(text), F.lit(pattern), 1), lambda t: F.lower(t))


def char_length(text: str | Column = "text") -> Column:
    """Length in Unicode code points."""
    return F.length(_col(text))


def word_count(text: str | Column = "text") -> Column:
    """Number of maximal runs of characters other than ASCII whitespace."""
    return F.regexp_count(_col(text), F.lit("[^ \\t\\n\\x0B\\f\\r]+"))
