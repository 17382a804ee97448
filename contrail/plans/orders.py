"""Analyses and loads of order headers (``purchases``), order lines and the product catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.timeparse import utc_date, utc_hour, utc_iso_weekday
from contrail.operators import orders as O
from contrail.operators.forecast import daily_forecast
from contrail.session import checkpointed, run_dir
from contrail.sources.tables import order_lines, products, purchases

SAMPLE_SALT = "sample:"
HLL_LG_K = 14


def purchases_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers once each, with the number of copies and the logging delay in whole seconds."""
    p = purchases(spark, tables_dir)
    g = p.groupBy("order_id").agg(
        F.any_value("shopper_id").alias("shopper_id"),
        F.any_value("order_number").alias("order_number"),
        F.any_value("placed_at").alias("placed_at"),
        F.any_value("logged_at").alias("logged_at"),
        F.any_value("days_since_prior").alias("days_since_prior"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.withColumn("delay_seconds", F.floor(O.delay_micros() / F.lit(1000000)).cast("long"))


def purchases_dedup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated headers (see :func:`load_purchases` for the writing job)."""
    return purchases_dedup(spark, tables_dir).select(
        "order_id", "shopper_id", "order_number", "placed_at", "logged_at", "days_since_prior", "copies",
        "delay_seconds",
    )


def load_purchases(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the de-duplicated headers as a Parquet table; fails if ``out_path`` exists."""
    df = purchases_dedup_load(spark, tables_dir)
    df.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def order_lines_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct order line with its copy count, status and the first failing check.

    Checks in order: 'null_product', 'unknown_product' (not in the catalogue),
    'no_header' (no purchases row for the order).
    """
    # Partitioned by order once: the collapse of repeats and the header lookup share that placement.
    lines = order_lines(spark, tables_dir)
    parts = O.row_parts(lines)
    lines = O.by_order(lines, parts).groupBy(
        "order_id", "add_to_cart_order", "product_id", "reordered").agg(F.count(F.lit(1)).alias("dup_count"))
    # Written first, so that lines of a hot product can be split; lines without a product are spread by order and match nothing.
    known = checkpointed(products(spark, tables_dir).select(F.col("product_id").alias("_key")).dropna().distinct()).withColumn("_known", F.lit(True))
    headed = O.by_order(purchases(spark, tables_dir).select("order_id"), parts).distinct().withColumn("_headed", F.lit(True))
    same = (F.coalesce("product_id", "order_id") == F.col("_key")) & (F.col("product_id").isNotNull() == F.col("_known"))
    j = lines.join(headed, "order_id", "left").join(known, same, "left")
    reason = (
        F.when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
        .when(F.col("_headed").isNull(), F.lit("no_header"))
    )
    j = j.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("bad"))
    )
    return j.select("order_id", "add_to_cart_order", "product_id", "reordered", "dup_count", "status", "reason")


def load_order_lines(spark: SparkSession, tables_dir: str, out_path: str) -> DataFrame:
    """Write the checked lines once, good ones to ``status=ok`` and bad ones with their reason to ``status=bad``.

    Fails if ``out_path`` exists. Returns the whole table.
    """
    order_lines_validate(spark, tables_dir).write.mode("errorifexists").partitionBy("status").parquet(out_path)
    return spark.read.parquet(out_path)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per basket size (distinct non-null products), and how many of them have a header."""
    lines = order_lines(spark, tables_dir).select("order_id", "product_id")
    parts = O.row_parts(lines)
    sizes = O.by_order(lines, parts).groupBy("order_id").agg(F.count_distinct("product_id").alias("size"))
    heads = O.by_order(purchases(spark, tables_dir).select("order_id"), parts).distinct().withColumn("_h", F.lit(1))
    j = sizes.join(heads, "order_id", "full_outer")
    j = j.select(F.coalesce("size", F.lit(0)).cast("int").alias("size"), F.coalesce("_h", F.lit(0)).alias("_h"))
    return j.groupBy("size").agg(F.count(F.lit(1)).alias("orders"), F.sum("_h").cast("long").alias("with_header"))


def hourly_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and lines per ISO weekday and UTC hour of placement."""
    lines = order_lines(spark, tables_dir)
    parts = O.row_parts(lines)
    h = O.distinct_headers(purchases(spark, tables_dir), parts).select("order_id", "placed_at")
    per_order = O.distinct_lines(lines, parts).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    j = h.join(per_order, "order_id", "left").select(
        utc_iso_weekday("placed_at").alias("weekday"), utc_hour("placed_at").alias("hour"),
        F.coalesce("lines", F.lit(0)).alias("lines"),
    )
    g = j.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").cast("long").alias("lines"))
    return g.withColumn("mean_basket", F.col("lines") / F.col("orders"))


def order_logging_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late headers reach the log: delay buckets per UTC placement day, with shares."""
    h = O.distinct_headers(purchases(spark, tables_dir))
    d = O.delay_micros()
    bucket = (
        F.when(d < F.lit(60 * 1000000), "under_1m")
        .when(d < F.lit(3600 * 1000000), "under_1h")
        .when(d < F.lit(86400 * 1000000), "under_1d")
        .otherwise("later")
    )
    g = h.select(utc_date("placed_at").alias("day"), bucket.alias("bucket")).groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("orders")
    )
    return g.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy("day")))


def department_daily_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders and reorder share per department and UTC day; unknown products apart."""
    lines = order_lines(spark, tables_dir)
    parts = O.row_parts(lines)
    # Looked up in a hash table, so that lines of a hot product are never sorted.
    depts = products(spark, tables_dir).select("product_id", "department").hint("shuffle_hash")
    j = O.distinct_lines(lines, parts).join(depts, "product_id", "left").withColumn(
        "department", F.coalesce("department", F.lit("unknown"))
    )
    # An order's lines lie together again, so its departments are told apart there and orders need no distinct count.
    per_order = O.by_order(j, parts).groupBy("order_id", "department").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("reordered").alias("again"), F.count("reordered").alias("known"))
    h = O.distinct_headers(purchases(spark, tables_dir), parts).select("order_id", utc_date("placed_at").alias("day"))
    return per_order.join(h, "order_id").groupBy("day", "department").agg(
        F.sum("lines").alias("lines"), F.count("order_id").alias("orders"),
        F.try_divide(F.sum("again"), F.sum("known")).alias("reorder_share"),
    )


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: distinct lines, orders, shoppers, reorder rate, name and department."""
    lines = order_lines(spark, tables_dir)
    parts = O.row_parts(lines)
    lines = O.distinct_lines(lines.filter(F.col("product_id").isNotNull()), parts)
    # One row per product of an order while the lines lie by order; shoppers are then the only distinct count.
    per_order = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("reordered").alias("again"), F.count("reordered").alias("known"))
    h = O.distinct_headers(purchases(spark, tables_dir), parts).select("order_id", "shopper_id")
    g = per_order.join(h, "order_id", "left").groupBy("product_id").agg(
        F.sum("lines").alias("lines"),
        F.count("order_id").alias("orders"),
        F.count_distinct("shopper_id").alias("shoppers"),
        F.try_divide(F.sum("again"), F.sum("known")).alias("reorder_rate"),
    )
    cat = products(spark, tables_dir).select("product_id", "product_name", "department")
    return g.join(cat, "product_id", "left").select(
        "product_id", "product_name", "department", "lines", "orders", "shoppers", "reorder_rate"
    )


def shopper_reorder_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: orders, lines, mean basket size, reorder share and mean days between orders.

    Lines are rolled up per order first, so the per-shopper step only sums
    one row per order and is partial on the map side.
    """
    lines = order_lines(spark, tables_dir)
    parts = O.row_parts(lines)
    h = O.distinct_headers(purchases(spark, tables_dir), parts).select("order_id", "shopper_id", "days_since_prior")
    per_order = O.per_order_lines(lines, parts)
    j = h.join(per_order, "order_id", "left")
    g = j.groupBy("shopper_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.sum("reordered_lines").alias("_reord"),
        F.avg("days_since_prior").alias("mean_days"),
    )
    return g.select(
        "shopper_id", "orders", "lines", (F.col("lines") / F.col("orders")).alias("mean_basket"),
        F.when(F.col("lines") > 0, F.col("_reord") / F.col("lines")).alias("reorder_share"), "mean_days",
    )


def sampled_order_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                        salt: str = SAMPLE_SALT) -> DataFrame:
    """A repeatable sample of orders with all their lines; the choice depends only on order_id and salt."""
    lines = order_lines(spark, tables_dir)
    return lines.filter(O.hash_fraction("order_id", salt) < F.lit(fraction)).select(
        "order_id", "product_id", "add_to_cart_order", "reordered"
    )


def approx_top_products(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of the lines, with their line counts.

    Counts are exact (a partial aggregation ships one record per product and
    task); the total is a scalar subquery of the same plan.
    """
    lines = order_lines(spark, tables_dir).filter(F.col("product_id").isNotNull())
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.filter(F.col("est_lines") >= F.lit(min_share) * total)


def approx_distinct_shoppers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct shoppers per product from mergeable HLL sketches (lgK 14, about 0.8 % error)."""
    lines = order_lines(spark, tables_dir).filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    h = O.distinct_headers(purchases(spark, tables_dir)).select("order_id", "shopper_id")
    j = lines.join(h, "order_id")
    return j.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("shopper_id", HLL_LG_K)).cast("double").alias("shoppers")
    )


def department_demand_forecast(daily: DataFrame, first: dt.date, last: dt.date, days: int = 14) -> tuple[DataFrame, DataFrame]:
    """Forecasts of each department's lines: of the latest ``days`` days beside their actual lines, and of the days after them.

    ``daily`` has ``department``, ``day`` and ``n``, the lines. The first table is made without the days it forecasts.
    """
    actual = daily.select("department", "day", F.col("n").alias("actual"))
    tested = daily_forecast(daily, "department", first, last - dt.timedelta(days), days).join(actual, ["department", "day"], "left")
    return tested.withColumn("actual", F.coalesce("actual", F.lit(0))), daily_forecast(daily, "department", first, last, days)


def department_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual lines of each department on the latest 14 days, forecast from the days before them.

    The next 14 days' forecast is written to a ``demand-forecast`` folder under the shared folder, and the mean
    absolute error of each department on the latest ones to ``demand-forecast-errors``.
    """
    span = purchases(spark, tables_dir).agg(utc_date(F.min("placed_at")).alias("first"), utc_date(F.max("placed_at")).alias("last")).first()
    daily = checkpointed(department_daily_lines(spark, tables_dir).select("department", "day", F.col("lines").alias("n")))
    today = dt.date(1970, 1, 1)  # without orders there is nothing to forecast, from any day
    tested, ahead = department_demand_forecast(daily, span.first or today, span.last or today)
    ahead.write.parquet(run_dir(spark, "demand-forecast"))
    tested.groupBy("department").agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_absolute_error")).write.parquet(
        run_dir(spark, "demand-forecast-errors"))
    return tested.select("department", "day", "forecast", "actual")
