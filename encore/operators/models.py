"""Classifier fitting and scoring as MLlib pipelines.

Every fit returns a ``PipelineModel`` that holds the feature assembler, the scaler fitted
on the training rows and the classifier together, so scoring new rows can never use
statistics from anything but the training set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 99
#: Partitions of a training set, unless the session says otherwise.
PARTITIONS = 4
#: Training rows that one task of a boosted ensemble takes at least, and its rounds between checkpoints.
TASK_ROWS, ROUNDS_KEPT = 32768, 5


def place_rows(df: DataFrame) -> DataFrame:
    """Deal training rows by their content to a fixed number of partitions, in a fixed order.

    Forests draw their samples partition by partition, so this makes a fitted model depend on its
    rows alone and not on how they were divided.  ``spark.encore.trainingPartitions`` sets the
    number; large training sets want more than the few that suit small ones.
    """
    partitions = int(df.sparkSession.conf.get("spark.encore.trainingPartitions", str(PARTITIONS)))
    return df.withColumn("_place", F.xxhash64(*df.columns)).repartition(partitions, "_place").sortWithinPartitions("_place").drop("_place")


def gather_rows(df: DataFrame) -> DataFrame:
    """The rows in no more partitions than their number is worth.

    Boosting runs a job for every level of every tree, one after another, so tasks with few rows
    only add to the time.  It draws no samples, so the division changes no more than the order of sums.
    """
    return df.coalesce(max(1, math.ceil(df.count() / TASK_ROWS)))


def feature_stages(cols: Sequence[str], center: bool = False) -> list:
    """Assemble ``cols`` and divide by the training sample stddev (optionally centre)."""
    return [
        VectorAssembler(inputCols=list(cols), outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol="features", withMean=center, withStd=True),
    ]


def logistic(max_iter: int = 100, reg: float = 0.0, elastic_net: float = 0.0, weight_col: str | None = None, family: str = "auto"):
    lr = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, fitIntercept=True, family=family)
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def random_forest(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32, seed: int = SEED):
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed)


def gbt(max_iter: int = 20, max_depth: int = 5, max_bins: int = 32, step_size: float = 0.1, seed: int = SEED):
    return GBTClassifier(maxIter=max_iter, maxDepth=max_depth, maxBins=max_bins, stepSize=step_size, seed=seed, checkpointInterval=ROUNDS_KEPT)


def linear_svc(max_iter: int = 100, reg: float = 0.0):
    return LinearSVC(maxIter=max_iter, regParam=reg, fitIntercept=True)


def fit(train: DataFrame, cols: Sequence[str], label: str, estimator) -> PipelineModel:
    """Fit scaler and ``estimator`` on the training rows only."""
    estimator.setLabelCol("_label")
    data = place_rows(train.withColumn("_label", F.col(label).cast("double"))).persist()
    try:
        return Pipeline(stages=[*feature_stages(cols), estimator]).fit(data)
    finally:
        data.unpersist()


def binary_scores(model: PipelineModel, rows: DataFrame, keep: Sequence[str], margin: bool = False, threshold: float = 0.5) -> DataFrame:
    """Score rows: ``score`` is P(class 1), or the class-1 margin when ``margin``."""
    out = model.transform(rows)
    if margin:
        score = vector_to_array("rawPrediction")[1]
        cut = 0.0
    else:
        score = vector_to_array("probability")[1]
        cut = threshold
    return out.select(*keep, score.cast("double").alias("score")).withColumn(
        "prediction", F.when(F.col("score") > cut, 1.0).otherwise(0.0)
    )


def multiclass_scores(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Predicted class index and the probability of that class."""
    out = model.transform(rows)
    prob = vector_to_array("probability")
    return out.select(
        *keep,
        F.col("prediction").cast("double").alias("prediction"),
        F.get(prob, F.col("prediction").cast("int")).cast("double").alias("probability"),
    )
