"""Command-line jobs: read an input file, run an analysis, write a text report.

    python -m contrail.jobs sentiment-logistic INPUT OUTPUT
    python -m contrail.jobs sentiment-tree INPUT OUTPUT
    python -m contrail.jobs topics INPUT OUTPUT
    python -m contrail.jobs baskets INPUT OUTPUT

INPUT is a comma-separated export with a header (``--format parquet`` for
Parquet). OUTPUT must not exist; the report is written there as text.
"""

from __future__ import annotations

import argparse
import sys
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import baskets as B
from contrail.operators import ratings as R
from contrail.plans import classify, reports
from contrail.plans.baskets import basket_rules
from contrail.plans.topics import extreme_airline_topics
from contrail.session import build_session
from contrail.sources.csv_exports import read_csv_posts
from contrail.sources.text_sink import write_lines


class InputError(ValueError):
    """The input lacks a column the job needs."""


class Reading(NamedTuple):
    """How to read a job's input."""

    format: str = "csv"
    multi_line: bool = True  # off: one record per line, and a large file is read by many tasks
    delimiter: str = ","
    schema: str | None = None  # column names and types; by default the header's names, all text


def read_input(spark: SparkSession, path: str, how: Reading = Reading()) -> DataFrame:
    if how.format == "parquet":
        return spark.read.parquet(path)
    return read_csv_posts(spark, path, how.multi_line, how.schema, how.delimiter)


def require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise InputError(f"input lacks column(s): {', '.join(missing)}")


def _posts(df: DataFrame) -> DataFrame:
    """Posts with text. Ids that are no whole number, as damaged records have, give way to a hash of the text."""
    require(df, "text", "airline_sentiment")
    key = F.xxhash64("text")
    if "tweet_id" in df.columns:
        key = F.coalesce(F.col("tweet_id").try_cast("long"), key)
    return df.filter(F.col("text").isNotNull()).select(key.alias("tweet_id"), "airline_sentiment", "text")


def sentiment_job(spark: SparkSession, input_path: str, output_dir: str, model: str = "logistic",
                  how: Reading = Reading()) -> DataFrame:
    """Tune, fit and evaluate a sentiment classifier; write its held-out metrics and the settings tried."""
    metrics, scores = classify.tuned_report(_posts(read_input(spark, input_path, how)), model)
    write_lines(reports.metrics_report(metrics, scores), output_dir)
    return metrics


def topics_job(spark: SparkSession, input_path: str, output_dir: str, how: Reading = Reading(),
               exact: bool = False) -> DataFrame:
    """Topics of the best- and worst-rated airline's posts; write the topic report.

    ``exact`` leaves out airlines whose names merely contain the chosen one.
    """
    df = read_input(spark, input_path, how)
    require(df, "text", "airline_sentiment", "airline")
    posts = df.filter(F.col("text").isNotNull()).select("airline", "airline_sentiment", "text")
    ratings = R.group_ratings(R.scored(posts), "airline")
    picks = [(r["role"], r["airline"]) for r in R.best_and_worst(ratings, "airline").collect()]
    topics = extreme_airline_topics(posts, picks, exact=exact)
    write_lines(reports.topics_report(topics), output_dir)
    return topics


def baskets_job(spark: SparkSession, input_path: str, output_dir: str, how: Reading = Reading(),
                order_col: str = "order_id", item_col: str = "product_id") -> DataFrame:
    """Top itemsets and rules of order lines; write the basket report.

    Item ids may be text; if all of them are whole numbers they are ordered as numbers.
    """
    df = read_input(spark, input_path, how)
    require(df, order_col, item_col)
    lines, number = df.select(F.col(order_col).alias("order_id"), F.col(item_col).alias("product_id")), F.col("product_id").try_cast("long")
    if lines.filter(F.col("product_id").isNotNull() & number.isNull()).isEmpty():
        lines = lines.withColumn("product_id", number)
    result = basket_rules(lines)
    sets = result.filter(F.col("section") == "itemset").select("rank", "items", "freq")
    rules = result.filter(F.col("section") == "rule").select("rank", F.col("items").alias("antecedent"), "consequent",
                                                             "confidence")
    write_lines(B.report_lines(sets, rules), output_dir)
    return result


JOBS = {
    "sentiment-logistic": lambda s, a, how: sentiment_job(s, a.input, a.output, "logistic", how),
    "sentiment-tree": lambda s, a, how: sentiment_job(s, a.input, a.output, "tree", how),
    "topics": lambda s, a, how: topics_job(s, a.input, a.output, how, exact=a.exact),
    "baskets": lambda s, a, how: baskets_job(s, a.input, a.output, how),
}


def main(argv=None) -> int:
    p = argparse.ArgumentParser(prog="contrail.jobs", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("--format", choices=["csv", "parquet"], default="csv")
    p.add_argument("--single-line", action="store_true", help="no record spans lines; many tasks can read one file")
    p.add_argument("--delimiter", default=",")
    p.add_argument("--schema", help="column names and types, such as 'order_id long, product_id string'")
    p.add_argument("--exact", action="store_true", help="topics: match airline names exactly, not as a part")
    args = p.parse_args(argv)
    spark = build_session(f"contrail-{args.job}")
    JOBS[args.job](spark, args, Reading(args.format, not args.single_line, args.delimiter, args.schema))
    return 0


if __name__ == "__main__":
    sys.exit(main())
