"""Sentiment classifiers: features, repeatable splits, tuning and scoring.

Tokenising and stop-word removal learn nothing, so they run once as column
expressions before tuning; the tuned pipeline holds only the hashing of
token counts and the classifier. Splits and folds come from a salted MD5
of the post id, so they do not depend on partitioning and every row of one
id falls on the same side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, Evaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import english_stop_words, remove_words, word_tokens
from contrail.operators.orders import hash_fraction

SPLIT_SALT = "split:"
FOLD_SALT = "fold:"
SEED = 7
# A tree's fit keeps a number per row and feature in memory: 4 KB a row with 1,000 features.
TREE_PART_ROWS = 65_536


def with_tokens(df: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Classifier tokens with Spark's English stop words removed (an empty list for null text).

    The optimizer may evaluate inferred predicates on derived columns before
    the null-text filter, and the hashing step does not accept null arrays,
    so the tokens are never null.
    """
    tokens = remove_words(word_tokens(text_col), english_stop_words())
    return df.withColumn(out, F.coalesce(tokens, F.array().cast("array<string>")))


def hash_split(df: DataFrame, key: str, train_fraction: float, salt: str = SPLIT_SALT) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from a salted hash of ``key`` (about ``train_fraction`` train)."""
    return df.withColumn(
        "split", F.when(hash_fraction(key, salt) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))
    )


def with_folds(df: DataFrame, key: str, num_folds: int, salt: str = FOLD_SALT) -> DataFrame:
    """Add an integer ``fold`` in [0, num_folds) from a salted hash of ``key``."""
    return df.withColumn("fold", F.floor(hash_fraction(key, salt) * F.lit(num_folds)).cast("int"))


class MarginAUCEvaluator(Evaluator):
    """Area under ROC of one class's raw margin against "not the most frequent class".

    The score is ``rawPrediction[margin_index]`` and a row is positive when
    its label index is not 0; this lets a binary ranking metric select a
    multiclass model. Evaluated exactly (no score binning).
    """

    def __init__(self, rawPredictionCol: str = "rawPrediction", labelCol: str = "label", margin_index: int = 1):
        super().__init__()
        self.raw_col = rawPredictionCol
        self.label_col = labelCol
        self.margin_index = margin_index

    def _evaluate(self, dataset: DataFrame) -> float:
        scored = dataset.select(
            vector_to_array(F.col(self.raw_col))[self.margin_index].alias("score"),
            (F.col(self.label_col) != 0).cast("double").alias("positive"),
        )
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="positive", numBins=0)
        return ev.evaluate(scored)

    def isLargerBetter(self) -> bool:
        return True

    def copy(self, extra=None):
        return MarginAUCEvaluator(self.raw_col, self.label_col, self.margin_index)


@dataclass
class TunedModel:
    """A tuned and refitted classifier with its grid scores and class names."""

    model: PipelineModel
    scores: DataFrame
    labels: list


def _indexer(label_col: str) -> StringIndexer:
    # Classes numbered by descending frequency; frequency ties resolve alphabetically.
    return StringIndexer(inputCol=label_col, outputCol="label", stringOrderType="frequencyDesc")


def _parallelism(requested: int | None, grid) -> int:
    """Concurrent fits: as requested, else one per grid setting up to eight."""
    return int(requested) if requested else max(1, min(len(grid), 8))


def _chosen_index(metrics: list[float]) -> int:
    best = max(metrics)
    return next(i for i, m in enumerate(metrics) if m == best)


def logistic_estimator(num_features: int = 1000, reg_param: float = 0.01, max_iter: int = 10):
    htf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=0.0, standardization=True, fitIntercept=True)
    return htf, lr, Pipeline(stages=[htf, lr])


def tree_estimator(num_features: int = 1000, max_depth: int = 5, max_bins: int = 32):
    htf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    dt = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini", maxDepth=max_depth,
                                maxBins=max_bins, seed=SEED)
    return htf, dt, Pipeline(stages=[htf, dt])


def _spread(rows: DataFrame, part_rows: int = TREE_PART_ROWS) -> DataFrame:
    """``rows`` in partitions of about ``part_rows`` at most."""
    n = rows.count()
    return rows if n <= part_rows else rows.repartition(max(n // part_rows + 1, rows.sparkSession.sparkContext.defaultParallelism))


def _index_labels(train: DataFrame, label_col: str):
    idx = _indexer(label_col).fit(train)
    return idx, idx.transform(train)


def tune_logistic(train: DataFrame, key: str, label_col: str = "airline_sentiment",
                  num_features=(10, 100, 1000), reg_params=(0.1, 0.01), num_folds: int = 2,
                  parallelism: int | None = None, max_iter: int = 10, selection: str = "margin_auc") -> TunedModel:
    """Grid-search the linear model by cross-validated margin AUC, then refit the best on all rows.

    Grid order is features ascending, regularisation descending, so the
    first best setting is the one with fewer features, then stronger
    regularisation. ``selection`` is 'margin_auc' (area under ROC of the
    class-1 margin against "not class 0") or 'f1' (weighted F1, which uses
    every class). ``parallelism`` (default: one fit per setting, at most
    eight) only sets how many fits run at once; it does not change results.
    """
    idx, data = _index_labels(train, label_col)
    data = with_folds(data, key, num_folds).select("tokens", "label", "fold").persist(StorageLevel.MEMORY_AND_DISK)
    htf, lr, pipe = logistic_estimator(max_iter=max_iter)
    grid = ParamGridBuilder().addGrid(htf.numFeatures, list(num_features)).addGrid(
        lr.regParam, sorted(reg_params, reverse=True)).build()
    evaluator = MarginAUCEvaluator() if selection == "margin_auc" else MulticlassClassificationEvaluator(
        labelCol="label", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=num_folds, foldCol="fold", parallelism=_parallelism(parallelism, grid), seed=SEED)
    cvm = cv.fit(data)
    metrics = list(cvm.avgMetrics)
    best = _chosen_index(metrics)
    rows = [(int(g[htf.numFeatures]), float(g[lr.regParam]), float(m), i == best)
            for i, (g, m) in enumerate(zip(grid, metrics))]
    scores = train.sparkSession.createDataFrame(
        rows, "num_features int, reg_param double, mean_metric double, chosen boolean")
    data.unpersist()
    return TunedModel(cvm.bestModel, scores, list(idx.labels))


def tune_tree(train: DataFrame, key: str, label_col: str = "airline_sentiment", num_features=(10, 100, 1000),
              num_folds: int = 2, parallelism: int | None = None) -> TunedModel:
    """Grid-search the tree's feature count by cross-validated weighted F1, then refit the best."""
    idx, data = _index_labels(train, label_col)
    data = _spread(with_folds(data, key, num_folds).select("tokens", "label", "fold")).persist(StorageLevel.MEMORY_AND_DISK)
    htf, dt, pipe = tree_estimator()
    grid = ParamGridBuilder().addGrid(htf.numFeatures, sorted(num_features)).build()
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, numFolds=num_folds,
                        foldCol="fold", parallelism=_parallelism(parallelism, grid), seed=SEED)
    cvm = cv.fit(data)
    metrics = list(cvm.avgMetrics)
    best = _chosen_index(metrics)
    rows = [(int(g[htf.numFeatures]), float(m), i == best) for i, (g, m) in enumerate(zip(grid, metrics))]
    scores = train.sparkSession.createDataFrame(rows, "num_features int, mean_metric double, chosen boolean")
    data.unpersist()
    return TunedModel(cvm.bestModel, scores, list(idx.labels))


def fit_single(train: DataFrame, pipeline: Pipeline, label_col: str = "airline_sentiment") -> TunedModel:
    """Fit one pipeline (no tuning) on the training rows."""
    idx, data = _index_labels(train, label_col)
    model = pipeline.fit(_spread(data.select("tokens", "label")))
    return TunedModel(model, None, list(idx.labels))


def save_model(tuned: TunedModel, path: str) -> None:
    """Write the fitted model with its class names, for :func:`load_model`."""
    names = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=tuned.labels)
    PipelineModel([*tuned.model.stages, names]).save(path)


def load_model(path: str) -> TunedModel:
    *stages, names = PipelineModel.load(path).stages
    return TunedModel(PipelineModel(stages), None, names.getLabels())


def predict(tuned: TunedModel, rows: DataFrame, keep=("tweet_id",), label_col: str | None = "airline_sentiment",
            with_probability: bool = False) -> DataFrame:
    """Score rows: the kept columns, ``true_label`` (if given), ``predicted_label`` and optionally its probability."""
    scored = tuned.model.transform(rows)
    scored = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=tuned.labels).transform(scored)
    cols = [F.col(c) for c in keep]
    if label_col:
        cols.append(F.col(label_col).alias("true_label"))
    cols.append(F.col("predicted_label"))
    if with_probability:
        cols.append(vector_to_array("probability")[F.col("prediction").cast("int")].alias("probability"))
    return scored.select(*cols)
