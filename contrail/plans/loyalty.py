"""Who comes back: returning shoppers, posters won back after a complaint, and products bought again."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.sentiment import is_label
from contrail.functions.timeparse import parse_created, utc_date
from contrail.operators import orders as O
from contrail.operators.recommend import recommended
from contrail.operators.segments import with_segment
from contrail.plans.orders import shopper_reorder_profile
from contrail.session import checkpointed, run_dir
from contrail.sources.tables import order_lines, products, purchases, tweets

REORDER_FEATURES = ("orders_before", "log_orders", "share_of_orders", "orders_since", "log_basket", "product_again", "log_product")
SPLIT_SALT = "reorder:"


def shopper_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the shoppers who first ordered in a week, how many order in each later week.

    A shopper is one row with the set of weeks they ordered in, so the only
    shuffle of orders is the one by shopper.
    """
    day = utc_date("placed_at")
    weeks = purchases(spark, tables_dir).select("shopper_id", F.date_sub(day, F.weekday(day)).alias("week")).dropna()
    shoppers = weeks.groupBy("shopper_id").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    seen = shoppers.select("cohort_week", F.explode("weeks").alias("week"))
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    counts = checkpointed(seen.groupBy("cohort_week", week_no).agg(F.count(F.lit(1)).alias("shoppers")))
    sizes = counts.filter("week_no = 0").select("cohort_week", F.col("shoppers").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_no", "shoppers", "cohort_size", (F.col("shoppers") / F.col("cohort_size")).alias("retention"))


def complainers_won_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airline, posters with a complaint, and those with praise created after their latest complaint."""
    posts = tweets(spark, tables_dir).filter(F.col("text").isNotNull() & F.col("airline").isNotNull())
    posts = posts.select("airline", "name", "airline_sentiment", parse_created("tweet_created").alias("at")).filter("at IS NOT NULL")
    last = lambda label: F.max(F.when(is_label("airline_sentiment", label), F.col("at")))
    posters = posts.groupBy("airline", "name").agg(last("negative").alias("complaint"), last("positive").alias("praise"))
    found = posters.filter("complaint IS NOT NULL").groupBy("airline").agg(
        F.count("name").alias("complainers"), F.count(F.when(F.col("praise") > F.col("complaint"), F.col("name"))).alias("won_back"))
    return found.withColumn("won_back_share", F.try_divide("won_back", "complainers"))


def reorder_rows(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per shopper and product of an earlier order, with features of the earlier orders and the outcome.

    The latest order's lines give ``bought_again`` and nothing else.
    """
    newest = F.struct("order_number", "order_id")
    shoppers = headers.groupBy("shopper_id").agg(F.max(newest).alias("latest"), F.count(F.lit(1)).alias("orders"))
    shoppers = shoppers.filter("orders > 1")
    parts = O.row_parts(lines)
    bought = O.by_order(lines.filter("product_id IS NOT NULL").select("order_id", "product_id"), parts).distinct()
    placed = bought.join(headers.select("order_id", "shopper_id", "order_number"), "order_id")
    placed = placed.repartition(parts, "shopper_id").join(shoppers, "shopper_id")
    is_latest = F.col("order_id") == F.col("latest.order_id")
    rows = placed.groupBy("shopper_id", "product_id").agg(
        F.count(F.when(~is_latest, 1)).alias("orders_before"), F.max(is_latest).alias("bought_again"),
        F.max(F.when(~is_latest, F.col("order_number"))).alias("last_number"),
        F.first(F.col("latest.order_number")).alias("latest_number"), F.first("orders").alias("orders"))
    rows = checkpointed(rows.filter("orders_before > 0"))
    by_product = rows.groupBy("product_id").agg(
        F.avg((F.col("orders_before") > 1).cast("double")).alias("product_again"), F.log(F.count(F.lit(1))).alias("log_product"))
    by_shopper = rows.groupBy("shopper_id").agg(F.log(F.count(F.lit(1))).alias("log_basket"))
    earlier = F.col("orders") - 1
    return rows.join(by_product, "product_id").join(by_shopper, "shopper_id").select(
        "shopper_id", "product_id", "orders_before", "bought_again", F.log(earlier).alias("log_orders"),
        (F.col("orders_before") / earlier).alias("share_of_orders"),
        (F.col("latest_number") - F.coalesce("last_number", "latest_number")).cast("double").alias("orders_since"),
        "log_basket", "product_again", "log_product",
        F.when(O.hash_fraction("shopper_id", SPLIT_SALT) < 0.8, "train").otherwise("test").alias("role"))


def reorder_predictions(headers: DataFrame, lines: DataFrame) -> tuple[DataFrame, float | None]:
    """Every row's chance of being bought again by one linear model, and its area under ROC on the test rows."""
    rows = checkpointed(reorder_rows(headers, lines).withColumn("label", F.col("bought_again").cast("double")))
    columns = ["shopper_id", "product_id", "orders_before", "bought_again", "role", "probability"]
    train = rows.filter("role = 'train'")
    if train.isEmpty():
        return rows.withColumn("probability", F.lit(None).cast("double")).select(columns), None
    model = Pipeline(stages=[VectorAssembler(inputCols=list(REORDER_FEATURES), outputCol="features"),
                             LogisticRegression(maxIter=30, regParam=1e-4, probabilityCol="chances")]).fit(train)
    # With one outcome only in training there is one chance.
    scored = model.transform(rows).withColumn("probability", F.coalesce(F.get(vector_to_array("chances"), F.lit(1)), F.lit(0.0)))
    test = scored.filter("role = 'test'")
    both = test.select("label").distinct().count() == 2
    area = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(test) if both else None
    return scored.select(columns), area


def reorder_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products bought before are in each shopper's latest order, as predicted from the earlier ones.

    The area under ROC on the test rows is written to a ``reorder-report`` folder under the shared folder.
    """
    headers = O.distinct_headers(purchases(spark, tables_dir)).filter("shopper_id IS NOT NULL")
    predictions, area = reorder_predictions(headers, order_lines(spark, tables_dir))
    spark.createDataFrame([("area_under_roc", area)], "metric string, value double").coalesce(1).write.parquet(run_dir(spark, "reorder-report"))
    return predictions


def shopper_recommendations(headers: DataFrame, lines: DataFrame, catalogue: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """``k`` products new to each shopper, from all earlier orders, tested on the latest; and how often they were bought then.

    The second table compares the share of recommended products in the latest orders with that of
    the most bought products new to each shopper.
    """
    latest = headers.groupBy("shopper_id").agg(F.max(F.struct("order_number", "order_id"))["order_id"].alias("latest_id"))
    placed = lines.select("order_id", "product_id").distinct().join(catalogue.select("product_id").distinct(), "product_id", "left_semi").join(
        headers.select("order_id", "shopper_id"), "order_id").join(latest, "shopper_id")
    is_latest = F.col("order_id") == F.col("latest_id")
    pairs = checkpointed(placed.groupBy("shopper_id", "product_id").agg(
        F.count(F.when(~is_latest, 1)).alias("n_orders"), F.max(is_latest).alias("in_latest")))
    bought_next = pairs.filter("in_latest").groupBy("shopper_id").agg(F.collect_set("product_id").alias("next"))
    found = checkpointed(recommended(pairs.filter("n_orders > 0"), k).join(bought_next, "shopper_id", "left").withColumn(
        "next", F.coalesce("next", F.array().cast("array<long>"))))
    share = lambda products: F.sum(F.size(F.array_intersect(products, "next"))) / F.sum(F.size(products))
    report = found.agg(share(F.col("best.product_id")).alias("recommended"), share(F.col("popular")).alias("most_bought"))
    rows = found.select("shopper_id", "next", F.posexplode("best").alias("place", "product"))
    return rows.select("shopper_id", (F.col("place") + 1).alias("rank"), "product.product_id", "product.score",
                       F.array_contains("next", F.col("product.product_id")).alias("bought_next")), report


def shopper_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for every shopper that they never bought, and whether their latest order has them.

    The shares bought are written to a ``recommendations-report`` folder under the shared folder.
    """
    headers = O.distinct_headers(purchases(spark, tables_dir)).filter("shopper_id IS NOT NULL")
    found, report = shopper_recommendations(headers, order_lines(spark, tables_dir), products(spark, tables_dir))
    report.write.parquet(run_dir(spark, "recommendations-report"))
    return found


def shopper_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five segments of shoppers by how often, how much and how recently they order.

    Each segment's size and mean figures are written to a ``segments-report`` folder under the shared folder.
    """
    latest = purchases(spark, tables_dir).groupBy("shopper_id").agg(F.max("placed_at").alias("latest"))
    idle = F.unix_micros(latest.agg(F.max("latest")).scalar()) - F.unix_micros("latest")
    profile = shopper_reorder_profile(spark, tables_dir).select("shopper_id", "orders", "mean_basket")
    shoppers = profile.join(latest, "shopper_id").select("shopper_id", "orders", "mean_basket", (idle / 86_400e6).alias("days_idle"))
    found = with_segment(shoppers, {"often": F.log("orders"), "much": F.col("mean_basket"), "recently": F.col("days_idle")})
    found.groupBy("segment").agg(
        F.count(F.lit(1)).alias("shoppers"), F.avg("orders").alias("orders"), F.avg("mean_basket").alias("mean_basket"),
        F.avg("days_idle").alias("days_idle")).write.parquet(run_dir(spark, "segments-report"))
    return found
