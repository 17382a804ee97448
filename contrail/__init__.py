"""Contrail: customer-feedback and basket analytics on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``contrail.functions`` - column expressions (sentiment scores, tokenizers,
  time parsing) that stay inside Spark's JVM code generation.
* ``contrail.operators`` - reusable relational and ML building blocks
  (group ratings, vocabularies, baskets and rules, classification metrics,
  tuned classifiers, topic models, de-duplication).
* ``contrail.sources`` - readers for the raw tables and the CSV exports, and
  the text-report sink.
* ``contrail.plans`` - the analyses themselves, each a function of
  ``(spark, tables_dir)`` returning a DataFrame, plus command-line jobs.
* ``contrail.streaming`` - Structured Streaming versions of the ingest and
  running aggregates, restartable from a checkpoint.
"""

__version__ = "0.1.0"
