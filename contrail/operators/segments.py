"""Segments of similar rows."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpointed


def with_segment(rows: DataFrame, features: dict[str, Column], k: int = 5, seed: int = 42) -> DataFrame:
    """``rows`` with ``segment``, one of up to ``k`` groups with similar ``features``, numbered from 0 by size.

    Features weigh the same: each is scaled to mean 0 and standard deviation 1. None may be null.
    Rows with equal features share a segment, so there are no more segments than different rows.
    """
    rows = checkpointed(rows.withColumns({f"_{name}": c for name, c in features.items()}))
    columns = [f"_{name}" for name in features]
    if rows.isEmpty():
        return rows.drop(*columns).withColumn("segment", F.lit(None).cast("int"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-4, featuresCol="_scaled", predictionCol="_cluster")]).fit(rows)
    found = checkpointed(model.transform(rows).drop("_raw", "_scaled", *columns))
    by_size = Window.orderBy(F.desc("count"), "_cluster")  # over k rows
    numbers = found.groupBy("_cluster").count().select("_cluster", (F.row_number().over(by_size) - 1).alias("segment"))
    return found.join(F.broadcast(numbers), "_cluster").drop("_cluster")
