"""Products for shoppers, learned from what all shoppers buy."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def recommended(bought: DataFrame, k: int = 10, rank: int = 4, seed: int = 42) -> DataFrame:
    """Per shopper, the ``k`` products never bought that a factor model scores highest, and the ``k`` most popular ones.

    ``bought`` has one row per ``shopper_id`` and ``product_id`` with ``n_orders``; ids must fit
    32 bits, as the model's do. Output: ``shopper_id``, ``best`` (product_id, score) and ``popular``
    (product ids), both best first and shorter only if few products are left.

    A shopper who knows n products needs the best n + k at most. Shoppers are ranked together
    with those who know up to twice as many, so that one heavy shopper does not lengthen all lists.
    """
    spark = bought.sparkSession
    known = bought.groupBy("shopper_id").agg(F.collect_set("product_id").alias("known"))
    known = known.withColumn("doublings", F.ceil(F.log2(F.size("known"))).cast("int"))
    sizes = sorted(r[0] for r in known.select("doublings").distinct().collect())
    result = spark.createDataFrame([], "shopper_id long, best array<struct<product_id: long, score: double>>, popular array<long>")
    if not sizes:
        return result
    model = ALS(rank=rank, maxIter=8, regParam=0.05, implicitPrefs=True, alpha=1.0, seed=seed, userCol="shopper_id", itemCol="product_id",
                ratingCol="n_orders").fit(bought.select("shopper_id", "product_id", F.col("n_orders").cast("float")))
    by_buyers = bought.groupBy("product_id").count().orderBy(F.desc("count"), "product_id").limit(k + 2 ** sizes[-1])
    most_bought = [r["product_id"] for r in by_buyers.collect()]  # no more than the heaviest shopper knows twice over
    for doublings in sizes:
        length = k + 2**doublings
        some = known.filter(F.col("doublings") == doublings).join(
            F.broadcast(spark.createDataFrame([(doublings, most_bought[:length])], "doublings int, popular array<long>")), "doublings")
        ranked = model.recommendForUserSubset(some.select("shopper_id"), length).withColumn("shopper_id", F.col("shopper_id").cast("long"))
        # Known products are taken out by hash: comparing each ranked product with each known one takes steps in their product.
        fresh = F.slice(F.array_except(F.col("recommendations.product_id").cast("array<long>"), "known"), 1, k)
        # As a lambda's argument, ``fresh`` is found once a shopper and not once a product.
        best = F.transform(F.array(fresh), lambda new: F.filter(
            "recommendations", lambda r: F.array_contains(new, r["product_id"].cast("long"))))[0]
        result = result.unionByName(some.join(ranked, "shopper_id").select(
            "shopper_id", best.cast("array<struct<product_id: long, score: double>>").alias("best"),
            F.slice(F.array_except("popular", "known"), 1, k).alias("popular")))
    return result
