"""Access to the raw tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The fifteen columns of a collected post, in export order.
TWEET_SCHEMA = T.StructType(
    [
        T.StructField("tweet_id", T.LongType()),
        T.StructField("airline_sentiment", T.StringType()),
        T.StructField("airline_sentiment_confidence", T.DoubleType()),
        T.StructField("negativereason", T.StringType()),
        T.StructField("negativereason_confidence", T.DoubleType()),
        T.StructField("airline", T.StringType()),
        T.StructField("airline_sentiment_gold", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("negativereason_gold", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("tweet_coord", T.StringType()),
        T.StructField("tweet_created", T.StringType()),
        T.StructField("tweet_location", T.StringType()),
        T.StructField("user_timezone", T.StringType()),
    ]
)
TWEET_COLUMNS = tuple(f.name for f in TWEET_SCHEMA.fields)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # An existing folder without data files is what an interrupted first write leaves.
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets")


def tweet_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_exports")


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "products")


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: the Parquet files and folders in ``tables_dir`` named like the table.

    New files that arrive there are picked up by later micro-batches.
    The schema is declared, never inferred, so the stream can start before
    any file exists.
    """
    if schema is None:
        schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}*.parquet")
