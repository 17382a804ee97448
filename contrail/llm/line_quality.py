"""Quality rules for texts, line by line first.

Every line is judged by itself: lines of jumbled marks, menus, and stock phrases
of web pages are removed. Dialogue, lists, tables and source code stay. A text that loses too much of itself this way
is rejected, as is one that is very short or repeats itself. All of it is
computed from a text's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import let

SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
# Marks that prose and code seldom mix; brackets and quotes tell code from a jumble of them.
LOUD_MARKS = "!#$%&*?@^~"
QUOTE_OR_BRACKET = r"""["'`(){}\[\]]"""
# A word with marks heaped on its end.
MARKED_WORD = r"[\p{L}\p{N}][,.;:]?(?:[!?]{2,}|([#$%&*^~@])\1{2,})(?!\S)"
# A separator between two entries of a menu or of a path to a page.
SEPARATOR = r"(?<=\S )[|»›•·>/](?= \S)"
# Code, comments, quotations and table rows use the same signs. So do shell pipes, which start in lower case, and lists with
# slashes, but these are short.
NO_MENU = r"""[=(){}\[\]_"`\\;]|^\s*(?:[|>#]|//)"""
PIPE = r"^\s*\p{Ll}[^»›•·]*$|^[^|»›•·>]*$"
PIPE_SEPARATORS = 4
# Stock phrases of pages in English, German, French and Spanish.
BOILERPLATE = (
    r"(?i)(?:(?:\bcopyright\b|©|\(c\)).{0,80})?\b(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    r"|(?:accept|use|uses|manage|allow) (?:all |our )?cookies|cookies? (?:policy|settings|preferences)"
    r"|privacy (?:policy|settings)|datenschutzerklärung|politique de confidentialité|política de privacidad"
    r"|terms (?:of (?:use|service)|and conditions)|(?:please )?(?:enable|requires?|disabled) javascript(?: to (?:continue|view|use))?|javascript is (?:disabled|required)"
    r"|(?:log|sign) (?:in|up|out) (?:to|for|with|now|here)|subscribe to (?:our|the) newsletter|skip to (?:main )?content"
    r"|(?:share|follow us) on (?:facebook|twitter|instagram|linkedin)|read more|click here|lorem ipsum)\b"
)
MARKED_WORDS = 4


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE_RUN), "")


def repeated_words(words: Column, width: int = 5) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the text."""

    def covered(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(places, lambda p: F.filter(
            p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])))
        starts = F.sort_array(F.transform(again, lambda x: x["i"]))
        step = lambda at, i: F.struct((at["n"] + i + width - F.greatest(at["end"], i)).alias("n"), (i + width).alias("end"))
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda at: at["n"])

    windows = lambda w: F.slice(F.transform(
        w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, width)])), F.lit(1), F.size(w) - width + 1)
    count = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return let(words, lambda w: F.when(F.size(w) > width, let(windows(w), count)).otherwise(0))


def line_fails(line: Column) -> Column:
    """Whether a line breaks the punctuation, the navigation or the boilerplate rule."""
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    words = count(rf"{WORD_CHAR}+")
    kinds = sum((F.contains(line, F.lit(mark)).cast("int") for mark in LOUD_MARKS), F.lit(0))
    jumble = (kinds >= 3) & (2 * count(r"\p{Punct}") > count(WORD_CHAR)) & ~line.rlike(QUOTE_OR_BRACKET)
    marked = line.rlike(MARKED_WORD) & let(count(MARKED_WORD), lambda n: (n >= MARKED_WORDS) & (3 * n >= words))
    navigation = line.rlike(SEPARATOR) & let(
        count(SEPARATOR), lambda n: (n >= 2) & (5 * n >= words) & ((n > PIPE_SEPARATORS) | ~line.rlike(PIPE))) & ~line.rlike(NO_MENU)
    # A sentence may well hold a stock phrase; what fails is a line that is little else.
    stock = line.rlike(BOILERPLATE) & (2 * F.length(F.regexp_replace(line, BOILERPLATE, "")) <= F.length(line))
    return jumble | marked | navigation | stock


def judge(docs: DataFrame, text_col: str = "text", min_words: int = 10, max_repeated_percent: int = 20,
          max_removed_percent: int = 50, prefix: str = "") -> DataFrame:
    """``docs`` with the measures and the verdict of each text added, under names that start with ``prefix``.

    ``clean_text`` holds the lines that pass, n_words, word_chars, n_symbols,
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words describe the whole text, ``base_failed`` says that it is
    shorter than ``min_words`` or that more than ``max_repeated_percent`` of
    its words are in repeated five-word windows, and ``kept`` is the verdict.
    A null text counts as empty and is rejected. Columns of ``docs`` with the
    same names are replaced.
    """
    text, n = F.coalesce(F.col(text_col), F.lit("")), lambda name: f"{prefix}{name}"
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda line: line.rlike(WORD_CHAR))
    measured = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    facts = F.struct(
        measured.alias("words"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(lines, lambda line: ~line_fails(line)), "\n").alias("clean_text"))

    def verdict(f: Column) -> Column:
        failed = (f["words"]["n_words"] < min_words) | (
            100 * f["words"]["n_repeat_words"] > max_repeated_percent * f["words"]["n_words"])
        lost = 100 * (F.length(text) - F.length(f["clean_text"])) > max_removed_percent * F.length(text)
        return F.struct(
            *[f["words"][c].alias(c) for c in ("n_words", "word_chars")], f["n_symbols"].alias("n_symbols"),
            f["n_dup_lines"].alias("n_dup_lines"), f["words"]["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"), (~failed & ~lost).alias("kept"), f["clean_text"].alias("clean_text"))

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text")
    whole = f"{prefix}verdict on {text_col}"
    judged = docs.withColumn(whole, let(facts, verdict))
    return judged.withColumns({n(c): F.col(f"`{whole}`")[c] for c in names}).drop(whole)


def clean(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Texts that pass :func:`judge`, without their failing lines; all columns of ``docs`` and no others."""
    judged = judge(docs, text_col, prefix="quality ")
    # A filter would be pushed below the verdict and compute it twice; a rejected text leaves nothing to explode.
    text = F.struct(F.col("`quality kept`").alias("kept"), F.col("`quality clean_text`").alias("text"))
    kept = judged.withColumn("quality passed", F.explode(F.filter(F.array(text), lambda t: t["kept"])))
    return kept.select(*[F.col("`quality passed`")["text"].alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
