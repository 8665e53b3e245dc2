"""The surge model: boosted regression trees over the nine model features.

The model is an MLlib ``Pipeline`` of a ``VectorAssembler`` (features in the
fixed model order) and a ``GBTRegressor``, so training is distributed over the
training rows and scoring is a projection that runs on every partition.

Learning rate: MLlib fits each tree after the first to the negative gradient
of squared error, which is twice the residual, and then scales it by
``stepSize``.  A configured learning rate of 0.1 is therefore passed as
``stepSize = 0.05``, so each tree moves the forecast by a tenth of the
residual it fitted.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.settings import (
    GBT_DEPTH,
    GBT_LEARNING_RATE,
    GBT_SEED,
    GBT_TREES,
    LABEL,
    MODEL_FEATURES,
)
from zonecast.storage import is_complete

VECTOR = "feature_vector"

# Training rows that make a task of their own worthwhile, and most rows of a task.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 1_000_000


def surge_pipeline(
    trees: int = GBT_TREES,
    depth: int = GBT_DEPTH,
    learning_rate: float = GBT_LEARNING_RATE,
    seed: int = GBT_SEED,
    max_bins: int = 256,
    features: tuple[str, ...] = MODEL_FEATURES,
) -> Pipeline:
    """Unfitted pipeline: assemble the features, the nine by default, then boosted trees."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=VECTOR)
    trees_stage = GBTRegressor(
        featuresCol=VECTOR,
        labelCol=LABEL,
        predictionCol="prediction",
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate / 2.0,
        lossType="squared",
        seed=seed,
        maxBins=max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        cacheNodeIds=False,
        checkpointInterval=10,
    )
    return Pipeline(stages=[assembler, trees_stage])


def in_even_shares(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of equal size: one for each core, fewer for few rows, a multiple for very many.

    Every level of every tree is a pass that ends with its slowest task.  Rows as they were read can
    lie in a few large partitions or in many small ones, since files follow splits and zones.  They are
    sorted, so that the same rows give the same bins.
    """
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    tasks = min(cores, math.ceil(count / MIN_TASK_ROWS)) * math.ceil(count / (cores * MAX_TASK_ROWS))
    return rows.repartition(max(tasks, 1)).sortWithinPartitions(*rows.columns)


def fit_surge_model(train_rows: DataFrame, **settings) -> PipelineModel:
    """Fit the pipeline on ``train_rows`` (the features and ``target_der``)."""
    pipeline = surge_pipeline(**settings)
    used = [*pipeline.getStages()[0].getInputCols(), LABEL]
    return pipeline.fit(in_even_shares(train_rows.select(*used)))


def _marker(path: str) -> str:
    return f"{path.rstrip('/')}_saved"


def save_model(model: PipelineModel, path: str, train_rows: int) -> None:
    """Save the model, replacing an earlier one, then mark the save as finished."""
    spark = SparkSession.getActiveSession()
    model.write().overwrite().save(path)
    spark.createDataFrame([(train_rows,)], "train_rows BIGINT").coalesce(1).write.mode(
        "overwrite"
    ).json(_marker(path))


def saved_model_exists(spark: SparkSession, path: str) -> bool:
    """True when a model save at ``path`` finished."""
    return is_complete(spark, _marker(path))


def saved_train_rows(spark: SparkSession, path: str) -> int:
    return spark.read.schema("train_rows BIGINT").json(_marker(path)).first().train_rows


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a finished model save; fails clearly when there is none."""
    if not saved_model_exists(spark, path):
        raise FileNotFoundError(f"no saved surge model at {path}; train the model first")
    return PipelineModel.load(path)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the model's unclipped ``prediction``."""
    return model.transform(rows).drop(VECTOR)


def describe(model: PipelineModel, train_rows: int) -> DataFrame:
    """One row describing a fitted model: rows, features, trees, depth."""
    spark = SparkSession.getActiveSession()
    trees_model = model.stages[-1]
    return spark.createDataFrame(
        [(train_rows, len(MODEL_FEATURES), trees_model.getNumTrees, trees_model.getMaxDepth())],
        "train_rows BIGINT, feature_count INT, trees INT, max_depth INT",
    )


def mean_absolute_error(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: rows and the unweighted mean of |label - prediction|."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"),
    )
