"""Toxicity grades by cumulative-link ordinal regression on the words of a text and their stems.

The chance that a text's grade is j or more is the logistic function of the
sum of its words' weights less the j-th threshold. All thresholds share the
weights, and they are kept in order. A text's severity is its expected grade.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import hashed_sample

WORD = re.compile(r"[^\W\d_]+")
STEM = 5
# Severity from which a text counts as grade 1; each further grade needs one more.
CUT = 0.4


def features(text: str) -> set[str]:
    """A text's words in lower case, and the first letters of the longer ones, which inflected forms share."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:STEM]}-" for w in words if len(w) > STEM}


class OrdinalModel(NamedTuple):
    weights: dict[str, float]  # only features whose weight is not 0
    thresholds: list[float]

    def severity(self, text: str) -> float:
        score = sum(self.weights.get(w, 0.0) for w in features(text))
        return float(_logistic(score - np.array(self.thresholds)).sum())


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(texts: list[str], grades: np.ndarray, min_texts: int = 4, penalty: float = 2e-4, rounds: int = 200,
        step: float = 0.3) -> OrdinalModel:
    """Fits features found in ``min_texts`` texts or more; ``penalty`` on absolute weights leaves most of them at 0.

    Grades count from 0. Without texts, or with one grade only, every text gets the lowest grade seen.
    """
    top = int(grades.max()) if len(grades) else 0
    if not len(grades) or grades.min() == top:
        return OrdinalModel({}, [-50.0] * top or [50.0])
    ids: dict[str, int] = {}
    words = [np.array([ids.setdefault(w, len(ids)) for w in features(t)], np.int64) for t in texts]
    cols, rows = np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])
    common = np.bincount(cols, minlength=len(ids)) >= min_texts
    at = np.cumsum(common) - 1
    rows, cols = rows[common[cols]], at[cols[common[cols]]]
    n, w = len(texts), np.zeros(int(common.sum()))
    rank = np.arange(1, top + 1)
    shares = np.clip((grades[:, None] >= rank).mean(0), 1e-6, 1 - 1e-6)
    thresholds = np.log((1 - shares) / shares)
    past_w, past_t = np.full(len(w), 1e-8), np.full(top, 1e-8)
    edges = lambda t: np.r_[-np.inf, t, np.inf]
    for _ in range(rounds):
        score = np.bincount(rows, w[cols], n)
        # A text has its grade if the score, with its noise, lies between the grade's two thresholds.
        p, q = _logistic(edges(thresholds)[grades + 1] - score), _logistic(edges(thresholds)[grades] - score)
        mass = np.maximum(p - q, 1e-12)
        dp, dq = p * (1 - p) / mass, q * (1 - q) / mass
        slope = (dp - dq) / n  # of the loss by the score
        g = np.bincount(cols, slope[rows], len(w))
        gt = np.bincount(grades, dq, top + 1)[1:] / n - np.bincount(grades, dp, top + 1)[:-1] / n
        past_w += g * g
        past_t += gt * gt
        rate = step / np.sqrt(past_w)
        w -= rate * g
        w = np.sign(w) * np.maximum(np.abs(w) - rate * penalty, 0)
        thresholds = np.maximum.accumulate(thresholds - step * gt / np.sqrt(past_t))
    names = np.array(list(ids), object)[common]
    return OrdinalModel({names[i]: float(w[i]) for i in np.flatnonzero(w)}, thresholds.tolist())


def severity_grades(texts: list[str], toxic: np.ndarray, marks: int = 3, ratio: float = 20.0) -> np.ndarray:
    """Grades 0 (not toxic), 1 and 2 from a yes-or-no label.

    A toxic text has grade 2 if it holds ``marks`` or more different words that are ``ratio`` times
    as common in toxic texts as in others.
    """
    sets = [set(WORD.findall(t.lower())) for t in texts]
    counts = {}
    for words, bad in zip(sets, toxic):
        for w in words:
            counts.setdefault(w, [0, 0])[int(bad)] += 1
    yes = max(1, int(toxic.sum()))
    no = max(1, len(toxic) - yes)
    strong = {w for w, (c, t) in counts.items() if t >= 5 and t / yes >= ratio * (c + 0.5) / no}
    return np.array([int(bad) and 1 + (len(words & strong) >= marks) for words, bad in zip(sets, toxic)], np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id",
                    text_col: str = "text") -> pd.DataFrame:
    """Texts and labels of at most ``most`` labelled documents, picked by a hash of the id.

    Ids labelled more than once count once, with the higher label; null ids, labels and texts are left out.
    """
    rows = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.groupBy(F.col(id_col).alias("labelled id")).agg(F.max(label_col).alias("label"))
    rows = F.broadcast(hashed_sample(rows, "labelled id", most))
    found = docs.join(rows, F.col(id_col) == F.col("labelled id")).filter(F.col(text_col).isNotNull())
    return found.select(F.col("labelled id").alias("id"), F.col(text_col).alias("text"), "label").toPandas().sort_values("id", ignore_index=True)


def grade(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``docs`` with severity (expected grade) and grade of each whole text.

    Null texts count as empty. Columns of ``docs`` with the same names are replaced.
    """

    @F.pandas_udf("double")
    def severities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.severity(text or "") for text in texts], dtype="float64")

    return docs.withColumn("severity", severities(text_col)).withColumn("grade", F.floor(F.col("severity") + (1 - CUT)).cast("int"))
