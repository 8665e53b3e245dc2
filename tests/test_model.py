"""The surge model: settings, save and reload, and learning a planted signal."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from zonecast.operators import model as model_ops
from zonecast.settings import LABEL, MODEL_FEATURES

SCHEMA = ", ".join(f"{c} DOUBLE" for c in MODEL_FEATURES) + f", {LABEL} DOUBLE"


def _planted(spark, n: int, seed: int):
    """Rows whose label is a fixed function of two features plus small noise."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        x = [rng.uniform(0, 2), rng.uniform(0.5, 3), rng.uniform(0.5, 3), rng.uniform(-50, 50),
             rng.uniform(-50, 50), rng.uniform(-20, 40), rng.uniform(0, 20)]
        hour = rng.randrange(24)
        x += [math.sin(2 * math.pi * hour / 24), math.cos(2 * math.pi * hour / 24)]
        label = 0.8 * x[1] + (1.0 if x[3] > 10 else 0.0) + rng.gauss(0, 0.05)
        rows.append((*x, label))
    return spark.createDataFrame(rows, SCHEMA)


def test_default_settings(spark):
    stages = model_ops.surge_pipeline().getStages()
    assert stages[0].getInputCols() == list(MODEL_FEATURES)
    trees = stages[1]
    assert trees.getMaxIter() == 100 and trees.getMaxDepth() == 6
    assert trees.getLossType() == "squared" and trees.getSeed() == 42
    # MLlib moves by twice stepSize per tree under squared error (see module notes).
    assert trees.getStepSize() == pytest.approx(0.05)


def test_beats_the_mean_and_survives_save_and_load(spark, tmp_path):
    train, test = _planted(spark, 1500, 1), _planted(spark, 400, 2)
    model = model_ops.fit_surge_model(train, trees=20)
    scored = model_ops.predict(model, test)
    mean = train.agg(F.avg(LABEL)).first()[0]
    errors = scored.agg(
        F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("model"),
        F.avg(F.abs(F.col(LABEL) - F.lit(mean))).alias("mean"),
        F.count(F.when(F.isnan("prediction") | F.col("prediction").isNull(), 1)).alias("bad"),
    ).first()
    assert errors.bad == 0
    assert errors.model < 0.5 * errors.mean

    path = str(tmp_path / "model")
    model_ops.save_model(model, path, train.count())
    assert model_ops.saved_model_exists(spark, path)
    reloaded = model_ops.load_model(spark, path)
    before = sorted(r.prediction for r in scored.collect())
    after = sorted(r.prediction for r in model_ops.predict(reloaded, test).collect())
    assert before == after
    described = model_ops.describe(reloaded, 1500).first()
    assert (described.feature_count, described.trees, described.max_depth) == (9, 20, 6)


def test_loading_without_a_save_fails_clearly(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved surge model"):
        model_ops.load_model(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize(("rows", "stored_in"), [(40_000, 1), (5_000, 50)])
def test_fits_on_even_shares_however_rows_are_stored(spark, monkeypatch, rows, stored_in):
    fitted_on = []
    monkeypatch.setattr(Pipeline, "fit", lambda self, train: fitted_on.append(train))
    value = F.col("id").cast("double")
    stored = spark.range(0, rows, 1, stored_in).select(*(value.alias(c) for c in (*MODEL_FEATURES, LABEL)))
    # Beside partitions without rows, as a split read together with another has them.
    model_ops.fit_surge_model(stored.union(spark.range(0, 1000, 1, 7).select(*(value.alias(c) for c in stored.columns)).where(f"{LABEL} < 0")))
    shares = [r["count"] for r in fitted_on[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == rows and max(shares) - min(shares) <= 0.01 * rows
    assert len(shares) == min(spark.sparkContext.defaultParallelism, math.ceil(rows / model_ops.MIN_TASK_ROWS))
