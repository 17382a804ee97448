"""Streaming jobs over table folders: each reads its table as a stream of Parquet files.

Every job takes the source folder, an output folder and a checkpoint
folder; running it again with the same folders resumes where it stopped
and gives the same final tables as one uninterrupted run. ``read_*``
functions return the current result tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.sentiment import is_label, sentiment_score
from contrail.functions.text import topic_terms
from contrail.functions.timeparse import parse_created, utc_date
from contrail.operators.classify import load_model, predict, with_tokens
from contrail.operators.episodes import with_episode
from contrail.operators.orders import LINE_KEY, by_order, row_parts
from contrail.operators.running import totals_before
from contrail.plans.ingest import checked_exports
from contrail.sources.tables import TWEET_COLUMNS, TWEET_SCHEMA, products, read_if_exists, stream_table
from contrail.streaming.sinks import batch_path, compact_log, read_batches, read_latest, run_available, write_batch

EXPORT_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
PURCHASE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("shopper_id", T.LongType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("placed_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("days_since_prior", T.DoubleType()),
])
ORDER_LINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

ORDER_FACT_SCHEMA = (
    "order_id bigint, add_to_cart_order int, shopper_id bigint, placed_at timestamp, product_id bigint, reordered int, "
    "product_name string, aisle string, department string")
ORDER_FACT_COLUMNS = tuple(field.split()[0] for field in ORDER_FACT_SCHEMA.split(", "))
CURATED_SCHEMA = "tweet_id bigint, airline string, airline_sentiment string, text string, created_utc timestamp"


def _p(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


# --- posts ingest -------------------------------------------------------------------------------

def tweet_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Curate posts with a UTC creation time; quarantine rows without text or with a bad time.

    Each input row is written exactly once: to ``curated`` when it has text
    and a parsable ``tweet_created``, else to ``quarantine`` with reason
    'no_text' (checked first) or 'bad_time'.
    """
    src = stream_table(spark, source_dir, "tweets", TWEET_SCHEMA, max_files_per_trigger)
    rows = src.withColumn("created_utc", parse_created("tweet_created")).withColumn(
        "reason",
        F.when(F.col("text").isNull(), F.lit("no_text")).when(F.col("created_utc").isNull(), F.lit("bad_time")),
    )

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(df.filter(F.col("reason").isNull()).select("tweet_id", "airline", "airline_sentiment", "text",
                                                                "created_utc"), _p(out_dir, "curated"), batch_id)
        write_batch(df.filter(F.col("reason").isNotNull()).select("reason", *TWEET_COLUMNS),
                    _p(out_dir, "quarantine"), batch_id)
        df.unpersist()

    run_available(rows, checkpoint, batch)


def read_curated(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T._parse_datatype_string(CURATED_SCHEMA)
    return read_batches(spark, _p(out_dir, "curated"), schema).drop("batch_id")


# --- export ingest ------------------------------------------------------------------------------

def export_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Parse export files as they arrive: good records to ``posts``, bad ones with the raw text to ``quarantine``.

    ``records`` keeps one row per record with its status, for the result view.
    """
    src = stream_table(spark, source_dir, "tweet_exports", EXPORT_SCHEMA, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        c = checked_exports(df).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(c.select("export_id", "record_no", "status", "reason", "tweet_id", "airline",
                             "airline_sentiment", "text"), _p(out_dir, "records"), batch_id)
        write_batch(c.filter(F.col("status") == "ok").select("export_id", "record_no", *TWEET_COLUMNS),
                    _p(out_dir, "posts"), batch_id)
        write_batch(c.filter(F.col("status") == "bad").select("export_id", "file_name", "record_no", "reason", "raw"),
                    _p(out_dir, "quarantine"), batch_id)
        c.unpersist()

    run_available(src, checkpoint, batch)


def read_export_records(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T._parse_datatype_string(
        "export_id bigint, record_no int, status string, reason string, tweet_id bigint, airline string, "
        "airline_sentiment string, text string")
    return read_batches(spark, _p(out_dir, "records"), schema).drop("batch_id")


# --- running aggregates -------------------------------------------------------------------------

def _update_log(spark, agg: DataFrame, out_dir: str, checkpoint: str) -> None:
    run_available(agg, checkpoint, lambda df, bid: write_batch(df, _p(out_dir, "updates"), bid), output_mode="update")


def airline_ratings_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> None:
    """Running sum and counts of sentiment scores per airline; each batch logs the airlines it changed."""
    src = stream_table(spark, source_dir, "tweets", TWEET_SCHEMA, max_files_per_trigger)
    rows = src.filter(F.col("text").isNotNull()).select("airline", sentiment_score("airline_sentiment").alias("score"))
    agg = rows.groupBy("airline").agg(
        F.sum("score").alias("score_sum"), F.count("score").alias("n_scored"), F.count(F.lit(1)).alias("n_rows")
    )
    _update_log(spark, agg, out_dir, checkpoint)


def read_airline_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T._parse_datatype_string("airline string, score_sum double, n_scored bigint, n_rows bigint")
    cur = read_latest(spark, _p(out_dir, "updates"), "airline", schema)
    return cur.select("airline", (F.col("score_sum") / F.col("n_scored")).alias("rating"), "n_scored", "n_rows")


def hourly_sentiment_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Hourly counts per airline by UTC creation hour, however late a post arrives.

    There is no watermark, as it would drop late posts; the state is one row per airline and hour.
    """
    src = stream_table(spark, source_dir, "tweets", TWEET_SCHEMA, max_files_per_trigger)
    rows = src.filter(F.col("text").isNotNull()).withColumn("created_utc", parse_created("tweet_created")).filter(
        F.col("created_utc").isNotNull())
    agg = rows.groupBy(
        F.window("created_utc", "1 hour").alias("w"), "airline"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(is_label("airline_sentiment", "negative").cast("long")).alias("negatives"),
        F.sum(is_label("airline_sentiment", "positive").cast("long")).alias("positives"),
    ).select("airline", F.col("w.start").alias("window_start"), "n", "negatives", "positives")
    _update_log(spark, agg, out_dir, checkpoint)


def read_hourly_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T._parse_datatype_string(
        "airline string, window_start timestamp, n bigint, negatives bigint, positives bigint")
    cur = read_latest(spark, _p(out_dir, "updates"), ["airline", "window_start"], schema)
    return cur.withColumn("negative_share", F.col("negatives") / F.col("n"))


def term_counts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Running counts of topic terms per airline."""
    src = stream_table(spark, source_dir, "tweets", TWEET_SCHEMA, max_files_per_trigger)
    rows = src.filter(F.col("text").isNotNull() & F.col("airline").isNotNull()).select(
        "airline", F.explode(topic_terms("text")).alias("term"))
    agg = rows.groupBy("airline", "term").agg(F.count(F.lit(1)).alias("term_count"))
    _update_log(spark, agg, out_dir, checkpoint)


def read_term_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T._parse_datatype_string("airline string, term string, term_count bigint")
    return read_latest(spark, _p(out_dir, "updates"), ["airline", "term"], schema)


# --- order streams ------------------------------------------------------------------------------

def order_lines_dedup_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Forward each distinct order line once; a batch drops what it repeats and what earlier batches wrote.

    The written lines are the memory, so the stream itself keeps no state.
    """
    src = stream_table(spark, source_dir, "order_lines", ORDER_LINE_SCHEMA, max_files_per_trigger)
    run_available(src, checkpoint, lambda df, batch_id: _write_new(spark, df, LINE_KEY, _p(out_dir, "lines"), batch_id))


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batches before this one wrote to ``path``."""
    found = read_if_exists(spark, path) if batch_id else None
    return None if found is None else found.filter(F.col("batch_id") < batch_id).drop("batch_id")


def _write_new(spark: SparkSession, df: DataFrame, key: tuple[str, ...], path: str, batch_id: int) -> None:
    """Write the rows of a batch whose ``key``, of an order or its line, was not written before, each once."""
    parts = row_parts(df)
    new, earlier = by_order(df, parts).dropDuplicates(list(key)), _earlier(spark, path, batch_id)
    if earlier is not None:
        span = df.agg(F.min("order_id").alias("low"), F.max("order_id").alias("high")).first()  # files of other orders are skipped
        same = earlier.filter(F.col("order_id").between(span["low"], span["high"])).select(*key)
        new = new.join(same, list(key), "left_anti").select(df.columns)
    write_batch(new, path, batch_id)


def read_dedup_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, _p(out_dir, "lines"), ORDER_LINE_SCHEMA).drop("batch_id")


def order_volume_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        window_minutes: int = 15, max_files_per_trigger: int | None = None) -> None:
    """Orders and distinct shoppers per placement window, from headers arriving late or twice.

    Each batch appends its headers, partitioned by UTC day, and recounts the
    windows it touched, with repeats of an order collapsed; partition
    pruning limits that read to the days of the batch. No header is too
    late to count, and the stream itself keeps no state.
    """
    src = stream_table(spark, source_dir, "purchases", PURCHASE_SCHEMA, max_files_per_trigger)
    secs = window_minutes * 60
    heads = src.select(
        "order_id", "shopper_id",
        F.timestamp_seconds(F.unix_seconds("placed_at") - F.pmod(F.unix_seconds("placed_at"), F.lit(secs))).alias(
            "window_start"),
    ).withColumn("day", utc_date("window_start"))
    headers_path, counts_path = _p(out_dir, "headers"), _p(out_dir, "counts")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        df.write.mode("overwrite").partitionBy("day").parquet(batch_path(headers_path, batch_id))
        days = [r["day"] for r in df.select("day").distinct().collect()]
        touched = df.select("window_start").distinct()
        if days:
            all_heads = spark.read.parquet(headers_path).filter(
                F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
            orders = all_heads.join(touched, "window_start", "left_semi").groupBy("window_start", "order_id").agg(
                F.max("shopper_id").alias("shopper_id"))
            counts = orders.groupBy("window_start").agg(
                F.count("order_id").alias("orders"), F.count_distinct("shopper_id").alias("shoppers"))
        else:
            counts = touched.filter(F.lit(False)).select("window_start", F.lit(0).cast("long").alias("orders"),
                                                         F.lit(0).cast("long").alias("shoppers"))
        write_batch(counts, counts_path, batch_id)
        df.unpersist()

    run_available(heads, checkpoint, batch)


def read_order_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T._parse_datatype_string("window_start timestamp, orders bigint, shoppers bigint")
    return read_latest(spark, _p(out_dir, "counts"), "window_start", schema)


def order_facts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Join order lines and headers, both arriving as streams, and add the catalogue's names.

    Either side may come first and at any delay, so both are written to
    tables of their own, without repeats. A batch joins its new lines with all
    headers so far and its new headers with the lines of earlier batches.
    """
    lines = stream_table(spark, source_dir, "order_lines", ORDER_LINE_SCHEMA, max_files_per_trigger)
    heads = stream_table(spark, source_dir, "purchases", PURCHASE_SCHEMA, max_files_per_trigger)
    both = lines.withColumn("is_line", F.lit(True)).unionByName(
        heads.select("order_id", "shopper_id", "placed_at").withColumn("is_line", F.lit(False)), allowMissingColumns=True)
    catalogue = products(spark, source_dir).dropDuplicates(["product_id"])
    lines_path, heads_path = _p(out_dir, "lines"), _p(out_dir, "headers")

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_new(spark, df.filter("is_line").select(*ORDER_LINE_SCHEMA.names), LINE_KEY, lines_path, batch_id)
        _write_new(spark, df.filter("NOT is_line").select("order_id", "shopper_id", "placed_at"), ("order_id",), heads_path, batch_id)
        new_lines, new_heads = (spark.read.parquet(batch_path(path, batch_id)) for path in (lines_path, heads_path))
        old_lines, old_heads = (_earlier(spark, path, batch_id) for path in (lines_path, heads_path))
        joined = new_lines.join(new_heads if old_heads is None else old_heads.unionByName(new_heads), "order_id")
        if old_lines is not None:
            joined = joined.unionByName(old_lines.join(new_heads, "order_id"))
        write_batch(joined.join(catalogue, "product_id", "left").select(*ORDER_FACT_COLUMNS), _p(out_dir, "facts"), batch_id)

    run_available(both, checkpoint, batch)


def read_order_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, _p(out_dir, "facts"), T._parse_datatype_string(ORDER_FACT_SCHEMA)).select(*ORDER_FACT_COLUMNS)


# --- closing hours after a fixed lateness --------------------------------------------------------

def late_post_drops_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           lateness_seconds: int = 2 * 3600, max_files_per_trigger: int | None = None) -> None:
    """Hourly post counts that close after a fixed lateness, with the posts dropped as too late.

    The watermark of a batch is the latest creation time seen in earlier
    batches minus ``lateness_seconds`` (as Spark's own watermark). A post
    older than it is dropped and logged in ``dropped``; other posts are
    counted per UTC hour in ``counts``. ``maxima`` keeps one row per batch
    with the latest creation time so far; the next batch reads only that row,
    also after a restart.
    """
    src = stream_table(spark, source_dir, "tweets", TWEET_SCHEMA, max_files_per_trigger)
    rows = src.filter(F.col("text").isNotNull()).withColumn("created_utc", parse_created("tweet_created")).filter(
        F.col("created_utc").isNotNull()).select("tweet_id", "airline", "created_utc")
    maxima_path = _p(out_dir, "maxima")

    def batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        prev_max = spark.read.parquet(batch_path(maxima_path, batch_id - 1)).first()["max_created"] if batch_id else None
        if prev_max is None:
            late = F.lit(False)
        else:
            late = F.unix_seconds("created_utc") < F.lit(int(prev_max.timestamp()) - lateness_seconds)
        tagged = df.withColumn("late", late)
        write_batch(tagged.filter("late").select("tweet_id", "airline", "created_utc"), _p(out_dir, "dropped"), batch_id)
        hours = tagged.filter(~F.col("late")).groupBy(
            F.timestamp_seconds(F.unix_seconds("created_utc") - F.pmod(F.unix_seconds("created_utc"), F.lit(3600)))
            .alias("window_start")).agg(F.count(F.lit(1)).alias("n"))
        write_batch(hours, _p(out_dir, "counts"), batch_id)
        cur = df.agg(F.max("created_utc").alias("m")).first()[0]
        newest = max([t for t in (prev_max, cur) if t is not None], default=None)
        write_batch(spark.createDataFrame([(newest,)], "max_created timestamp"), maxima_path, batch_id)
        df.unpersist()

    run_available(rows, checkpoint, batch)


def read_late_post_hours(spark: SparkSession, out_dir: str, lateness_seconds: int = 2 * 3600) -> DataFrame:
    """Per UTC hour: counted posts, posts dropped as late, and whether the hour is closed."""
    counts = read_batches(spark, _p(out_dir, "counts"), T._parse_datatype_string("window_start timestamp, n bigint"))
    dropped = read_batches(spark, _p(out_dir, "dropped"), T._parse_datatype_string(
        "tweet_id bigint, airline string, created_utc timestamp"))
    maxima = read_batches(spark, _p(out_dir, "maxima"), T._parse_datatype_string("max_created timestamp"))
    wm = maxima.agg((F.unix_seconds(F.max("max_created")) - F.lit(lateness_seconds)).alias("wm"))
    c = counts.groupBy("window_start").agg(F.sum("n").alias("n"))
    d = dropped.groupBy(
        F.timestamp_seconds(F.unix_seconds("created_utc") - F.pmod(F.unix_seconds("created_utc"), F.lit(3600)))
        .alias("window_start")).agg(F.count(F.lit(1)).alias("dropped"))
    j = c.join(d, "window_start", "full_outer").select(
        "window_start", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("dropped", F.lit(0)).alias("dropped"))
    w = wm.first()["wm"]
    closed = F.lit(False) if w is None else (F.unix_seconds("window_start") + F.lit(3600) <= F.lit(int(w)))
    return j.withColumn("closed", closed)


def read_dropped_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, _p(out_dir, "dropped"), T._parse_datatype_string(DROPPED_SCHEMA)).drop("batch_id")


ARRIVAL_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("airline", T.StringType()),
    T.StructField("tweet_created", T.StringType()),
])
DROPPED_SCHEMA = "tweet_id bigint, airline string, created_utc timestamp"


def dropped_posts_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Keep when each post was created and collected, for :func:`read_lost_posts`."""
    src = stream_table(spark, source_dir, "tweet_arrivals", ARRIVAL_SCHEMA, max_files_per_trigger)
    rows = src.withColumn("created_utc", parse_created("tweet_created")).filter(
        F.col("created_utc").isNotNull() & F.col("collected_at").isNotNull()).drop("tweet_created")
    run_available(rows, checkpoint, lambda df, batch_id: write_batch(df, _p(out_dir, "arrivals"), batch_id))


def read_lost_posts(spark: SparkSession, out_dir: str, lateness_seconds: int = 2 * 3600) -> DataFrame:
    """Posts created more than ``lateness_seconds`` before the newest post of an earlier collector run.

    A run that arrives late can make posts of later runs late too, so lateness is
    judged over all arrivals. How they were cut into files or batches, and in which order
    these came, makes no difference.
    """
    posts = read_batches(spark, _p(out_dir, "arrivals"), T._parse_datatype_string(f"{DROPPED_SCHEMA}, collected_at timestamp"))
    newest = totals_before(posts, [], "collected_at", {"newest": (F.max, "created_utc")})
    late = F.unix_micros("created_utc") < F.unix_micros("newest") - lateness_seconds * 1_000_000
    return posts.join(newest, "collected_at").filter(late).select("tweet_id", "airline", "created_utc")


COMPLAINT_KEY = ["name", "airline", "tweet_id", "reason", "day"]
COMPLAINT_SCHEMA = "name string, airline string, tweet_id bigint, reason string, day date, first_at timestamp, last_at timestamp"


def complaint_episodes_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> None:
    """Keep when each complaint was made, for :func:`read_complaint_episodes`.

    The state has one small row per complaint, so a busy poster's complaints are spread over all tasks.
    """
    src = stream_table(spark, source_dir, "tweets", TWEET_SCHEMA, max_files_per_trigger)
    at = parse_created("tweet_created")
    rows = src.filter(F.col("airline").isNotNull() & is_label("airline_sentiment", "negative")).select(
        "name", "airline", "tweet_id", F.col("negativereason").alias("reason"), at.alias("at")).filter("at IS NOT NULL")
    made = rows.withColumn("day", utc_date("at")).groupBy(*COMPLAINT_KEY).agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    _update_log(spark, made, out_dir, checkpoint)


def read_complaint_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Episodes of complaints by one poster about one airline, each less than 24 hours after the one before.

    A late post that closes the gap between two episodes joins them.
    """
    made = read_latest(spark, _p(out_dir, "updates"), COMPLAINT_KEY, T._parse_datatype_string(COMPLAINT_SCHEMA))
    return with_episode(made, ["name", "airline"]).groupBy("name", "airline", "started_at").agg(
        F.max("last_at").alias("ended_at"), F.count_distinct("tweet_id").alias("posts"),
        F.sort_array(F.collect_set("reason")).alias("reasons"))


SCORED_SCHEMA = "tweet_id bigint, airline string, predicted_label string, probability double"


def sentiment_scoring_stream(spark: SparkSession, source_dir: str, model_path: str, out_dir: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> None:
    """Predict the sentiment of arriving posts with text by the model saved at ``model_path``."""
    tuned = load_model(model_path)
    posts = stream_table(spark, source_dir, "tweets", TWEET_SCHEMA, max_files_per_trigger).filter(F.col("text").isNotNull())
    scored = predict(tuned, with_tokens(posts.select("tweet_id", "airline", "text")), keep=("tweet_id", "airline"), label_col=None,
                     with_probability=True)
    run_available(scored, checkpoint, lambda df, batch_id: write_batch(df, _p(out_dir, "scored"), batch_id))


def read_scored_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, _p(out_dir, "scored"), T._parse_datatype_string(SCORED_SCHEMA)).drop("batch_id")


# Update logs of the running aggregates, with their keys and row schemas, for compaction.
UPDATE_LOGS = {
    "airline_ratings": ("updates", ["airline"], "airline string, score_sum double, n_scored bigint, n_rows bigint"),
    "hourly_sentiment": ("updates", ["airline", "window_start"],
                         "airline string, window_start timestamp, n bigint, negatives bigint, positives bigint"),
    "term_counts": ("updates", ["airline", "term"], "airline string, term string, term_count bigint"),
    "complaint_episodes": ("updates", COMPLAINT_KEY, COMPLAINT_SCHEMA),
    "order_volume": ("counts", ["window_start"], "window_start timestamp, orders bigint, shoppers bigint"),
}


def compact(spark: SparkSession, out_dir: str, job: str) -> int | None:
    """Fold a running aggregate's update log into a snapshot so later reads start from it."""
    folder, keys, schema = UPDATE_LOGS[job]
    return compact_log(spark, _p(out_dir, folder), keys, T._parse_datatype_string(schema))
