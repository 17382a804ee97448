"""Numeric sentiment scores on the five-point scale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score of each crowd label on the five-point scale.
LABEL_SCORES = {"positive": 5.0, "neutral": 2.5, "negative": 1.0}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_score(label: str | Column = "airline_sentiment") -> Column:
    """Score a sentiment label.

    The label is trimmed of outer spaces and compared case-sensitively with
    ``positive`` (5.0), ``neutral`` (2.5) and ``negative`` (1.0).  Any other
    value that reads as a number gives that number; everything else is null.
    ``try_cast`` keeps non-numeric labels from failing under ANSI mode.
    """
    t = F.trim(_col(label))
    expr = F.when(t == "positive", F.lit(LABEL_SCORES["positive"]))
    expr = expr.when(t == "neutral", F.lit(LABEL_SCORES["neutral"]))
    expr = expr.when(t == "negative", F.lit(LABEL_SCORES["negative"]))
    return expr.otherwise(t.try_cast("double"))


def is_label(label: str | Column, value: str) -> Column:
    """True when the trimmed label equals ``value`` exactly, false otherwise (never null)."""
    return F.coalesce(F.trim(_col(label)) == F.lit(value), F.lit(False))
