"""Group ratings from sentiment scores and the choice of the best and worst group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.sentiment import sentiment_score


def with_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows whose text is not null; empty and all-space texts are kept."""
    return df.filter(F.col(text_col).isNotNull())


def scored(df: DataFrame, label_col: str = "airline_sentiment", score_col: str = "score") -> DataFrame:
    return df.withColumn(score_col, sentiment_score(label_col))


def group_ratings(df: DataFrame, group_cols, score_col: str = "score") -> DataFrame:
    """Mean of the non-null scores per group, with scored and total row counts.

    Null group values form their own group. The aggregate is partial on the
    map side, so a hot group costs no more than a cold one.
    """
    if isinstance(group_cols, str):
        group_cols = [group_cols]
    return df.groupBy(*group_cols).agg(
        F.avg(score_col).alias("rating"),
        F.count(score_col).alias("n_scored"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def rankable(ratings: DataFrame, group_col: str) -> DataFrame:
    """Groups that can be ranked: a non-null group value with at least one score."""
    return ratings.filter(F.col(group_col).isNotNull() & F.col("rating").isNotNull())


def best_group(ratings: DataFrame, group_col: str) -> DataFrame:
    """The group with the highest mean; ties go to the smaller name. Zero or one row."""
    return rankable(ratings, group_col).orderBy(F.desc("rating"), F.asc(group_col)).limit(1)


def worst_group(ratings: DataFrame, group_col: str) -> DataFrame:
    """The group with the lowest mean; ties go to the smaller name. Zero or one row."""
    return rankable(ratings, group_col).orderBy(F.asc("rating"), F.asc(group_col)).limit(1)


def best_and_worst(ratings: DataFrame, group_col: str) -> DataFrame:
    """Two rows, ``role`` 'best' and 'worst', each a top-1 over the ranked groups."""
    best = best_group(ratings, group_col).withColumn("role", F.lit("best"))
    worst = worst_group(ratings, group_col).withColumn("role", F.lit("worst"))
    return best.unionByName(worst)


def best_and_worst_per(ratings: DataFrame, part_col: str, group_col: str) -> DataFrame:
    """Best and worst group within each value of ``part_col`` (e.g. per day).

    A window per partition value ranks the already-aggregated groups, so each
    window task sorts only the groups of one value, not its rows.
    """
    r = rankable(ratings, group_col)
    up = Window.partitionBy(part_col).orderBy(F.desc("rating"), F.asc(group_col))
    down = Window.partitionBy(part_col).orderBy(F.asc("rating"), F.asc(group_col))
    ranked = r.withColumn("_best", F.row_number().over(up)).withColumn("_worst", F.row_number().over(down))
    best = ranked.filter(F.col("_best") == 1).withColumn("role", F.lit("best"))
    worst = ranked.filter(F.col("_worst") == 1).withColumn("role", F.lit("worst"))
    return best.unionByName(worst).drop("_best", "_worst")


def rows_of_groups(df: DataFrame, picks, group_col: str, exact: bool = False) -> DataFrame:
    """Rows whose group contains (or, with ``exact``, equals) a chosen name.

    ``picks`` is a small list of ``(role, name)`` pairs. Each becomes a literal
    filter, which reaches the Parquet scan as a pushed ``StringContains``.
    Case-sensitive: 'Skyline Air' also selects 'Skyline Airlink'.
    """
    parts = []
    for role, name in picks:
        cond = (F.col(group_col) == F.lit(name)) if exact else F.col(group_col).contains(F.lit(name))
        parts.append(df.filter(cond).select(F.lit(role).alias("role"), F.lit(name).alias("chosen"), "*"))
    if not parts:
        # No group was chosen: the same columns, no rows.
        return df.filter(F.lit(False)).select(
            F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("chosen"), "*")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_share(df: DataFrame, part_cols, count_col: str = "n", share_col: str = "share") -> DataFrame:
    """Add each row's share of its partition total (over an aggregated table)."""
    if isinstance(part_cols, str):
        part_cols = [part_cols]
    w = Window.partitionBy(*part_cols)
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))
