"""Modelling jobs, as functions of (spark, data_dir).

The model is trained once on the train split of the model input table and
saved under the trip job's output folder; scoring jobs load the saved model
rather than retrain.  Only the fitted model and one-row metrics reach the
Spark driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.surge import surge_action, surge_level
from zonecast.functions.time import hour_cos, hour_of, hour_sin, ntz
from zonecast.operators import model as model_ops
from zonecast.operators import neighbours, ranges, scoring
from zonecast.operators import weather as wx
from zonecast.operators.cells import zone_cells
from zonecast.operators.features import time_series_features, zone_order
from zonecast.operators.fleet import travel_times
from zonecast.plans import trip_job
from zonecast.plans.cells import trip_job_dir
from zonecast.plans.features import latest_per_zone
from zonecast.plans.trip_job import input_key
from zonecast.plans.weather import (
    complete_rows,
    model_input_table,
    weather_to_quarter_hours,
    with_weather,
)
from zonecast.settings import CITY_TIME_ZONE, DEFAULT_AS_OF, DEFAULT_CUTOFF, FACTOR_NAMES, LABEL, MODEL_FEATURES
from zonecast.sources.scenarios import scan_scenarios
from zonecast.sources.trips import union_trips
from zonecast.sources.weather import responses_key
from zonecast.storage import checkpoint, is_complete, job_dir, write_parquet

# Models of the walk-forward evaluation that are fitted at the same time.
FOLDS_AT_ONCE = 4


def model_path(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> str:
    """Where the surge model for these inputs and this cutoff is saved."""
    inputs = input_key(spark, data_dir), responses_key(spark, data_dir)
    return job_dir(spark, "surge_model", trip_job_dir(spark, data_dir), cutoff, *inputs)


def _train_and_save(spark: SparkSession, data_dir: str, cutoff: str, **settings) -> tuple[object, int, DataFrame]:
    # Written once, since the fit passes over its input many times.
    rows = checkpoint(model_input_table(spark, data_dir, cutoff))
    train = rows.where(F.col("split") == "train")
    count = train.count()
    if count == 0:
        raise ValueError("the train split has no complete model input rows")
    model = model_ops.fit_surge_model(train, **settings)
    model_ops.save_model(model, model_path(spark, data_dir, cutoff), count)
    return model, count, rows


def saved_model(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF):
    """The saved model for these inputs, training and saving it first if there is none."""
    path = model_path(spark, data_dir, cutoff)
    if not model_ops.saved_model_exists(spark, path):
        _train_and_save(spark, data_dir, cutoff)
    return model_ops.load_model(spark, path)


def train_model(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, **settings) -> DataFrame:
    """Fit the boosted trees on the train split, save the model, describe it.

    ``settings`` are those of ``surge_pipeline``, such as the number of trees.
    """
    model, count, _ = _train_and_save(spark, data_dir, cutoff, **settings)
    return model_ops.describe(model, count)


def scored_test_rows(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The test rows of the model input table with the saved model's forecasts."""
    model = saved_model(spark, data_dir, cutoff)
    test = model_input_table(spark, data_dir, cutoff).where(F.col("split") == "test")
    return model_ops.predict(model, test)


def predict_der(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """One forecast of the next DER per test row, from the saved model."""
    return scored_test_rows(spark, data_dir, cutoff).select(
        "zone", "time_bin", "target_der", "prediction"
    )


def model_forecast_labels(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every test forecast with its surge level, suggested action and key factors."""
    scored = scoring.with_labels(scored_test_rows(spark, data_dir, cutoff), "prediction")
    return scoring.with_factors(scored).select(
        "zone", "time_bin", "prediction", "surge_level", "action", *FACTOR_NAMES
    )


def model_vs_baseline_mae(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Test error of the model, of the baseline score and of the train mean."""
    rows = model_input_table(spark, data_dir, cutoff)
    train_mean = rows.where(F.col("split") == "train").agg(F.avg(LABEL)).first()[0]
    scored = scoring.baseline_score(scored_test_rows(spark, data_dir, cutoff))
    label = F.col(LABEL)
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(label - F.col("score"))).alias("baseline_mae"),
        F.avg(F.abs(label - F.lit(train_mean).cast("double"))).alias("mean_mae"),
        F.avg(F.abs(label - F.col("prediction"))).alias("model_mae"),
    )


def train_evaluate_surge_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, **settings
) -> DataFrame:
    """The whole modelling job: load splits, add weather and hour features, fit on
    train, save the model, predict test and report the split shapes and test MAE."""
    model, count, rows = _train_and_save(spark, data_dir, cutoff, **settings)
    test = model_ops.predict(model, rows.where(F.col("split") == "test"))
    metrics = model_ops.mean_absolute_error(test).select(
        F.lit(count).cast("bigint").alias("train_rows"),
        F.col("rows").cast("bigint").alias("test_rows"),
        "mae",
    )
    metrics = checkpoint(metrics)
    row = metrics.first()
    print(f"surge model: {row.train_rows} train rows, {row.test_rows} test rows, test MAE {row.mae}")
    return metrics


def candidate_rows(cells: DataFrame, weather: DataFrame) -> DataFrame:
    """Feature rows of every cell (labelled or not) with weather and hour features,
    restricted to rows with all nine features present."""
    rows = wx.join_weather(time_series_features(cells), weather)
    hour = hour_of(F.col("time_bin"))
    rows = rows.withColumns({"hour": hour, "hour_sin": hour_sin(hour), "hour_cos": hour_cos(hour)})
    return rows.dropna(subset=list(MODEL_FEATURES))


def next_bin_model_forecast(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Per zone, the saved model's forecast from its latest complete feature row."""
    cells = zone_cells(union_trips(spark, data_dir))
    latest = latest_per_zone(candidate_rows(cells, weather_to_quarter_hours(spark, data_dir)), as_of)
    scored = model_ops.predict(saved_model(spark, data_dir, cutoff), latest)
    return scored.select(
        "zone", "time_bin", "prediction",
        surge_level(F.col("prediction")).alias("surge_level"),
        surge_action(F.col("prediction")).alias("action"),
    )


def score_scenarios_with_model(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Score every typed scenario with the saved model (fractional hours kept)."""
    coerced = scoring.coerce_scenarios(scan_scenarios(spark, data_dir))
    rows = coerced.withColumns({
        "hour_sin": hour_sin(F.col("hour")), "hour_cos": hour_cos(F.col("hour")),
    })
    scored = model_ops.predict(saved_model(spark, data_dir, cutoff), rows)
    return scored.select(
        "scenario_id", "hour_sin", "hour_cos", "prediction",
        surge_level(F.col("prediction")).alias("surge_level"),
    )


def local_weather_model_test(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, time_zone: str = CITY_TIME_ZONE, **settings
) -> DataFrame:
    """Whether forecasts are better with weather matched to trips by local time than by UTC.

    Two models are fitted and tested on the same rows, those complete under both.
    """
    key = ["split", "zone", "time_bin"]
    rows = {clock: complete_rows(with_weather(spark, data_dir, cutoff, zone)) for clock, zone in (("utc", None), ("local", time_zone))}
    shared = checkpoint(rows["utc"].select(*key).join(rows["local"].select(*key), key))
    results = []
    for clock, complete in rows.items():
        used = checkpoint(complete.join(shared, key, "left_semi"))
        train, test = (used.where(F.col("split") == split) for split in ("train", "test"))
        count = train.count()
        if count == 0:
            raise ValueError("the train split has no rows that are complete under both clocks")
        scored = model_ops.predict(model_ops.fit_surge_model(train, **settings), test)
        results.append((clock, count, *model_ops.mean_absolute_error(scored).first()))
    return spark.createDataFrame(results, "weather_clock STRING, train_rows BIGINT, test_rows BIGINT, mae DOUBLE")


def near_zone_forecasts(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, **settings) -> DataFrame:
    """Whether forecasts are better when the model also sees how busy the nearby zones are.

    Each test row has the forecast of the saved model and that of a model with three more features.  Which
    zones are near comes from trips before the cutoff only, so nothing is known from the test period.
    """
    cells = trip_job.checkpoint_cells(spark, data_dir, trip_job_dir(spark, data_dir))
    near = neighbours.near_zones(travel_times(union_trips(spark, data_dir).where(F.col("pickup_ts") < ntz(cutoff))))
    # Written once, since the fit passes over its input many times.
    rows = checkpoint(neighbours.with_near_cells(model_input_table(spark, data_dir, cutoff), cells, near))
    train, test = (rows.where(F.col("split") == split) for split in ("train", "test"))
    if train.isEmpty():
        raise ValueError("the train split has no complete model input rows")
    model = model_ops.fit_surge_model(train, features=(*MODEL_FEATURES, *neighbours.NEAR_FEATURES), **settings)
    own = model_ops.predict(saved_model(spark, data_dir, cutoff), test).withColumnRenamed("prediction", "own_prediction")
    return model_ops.predict(model, own).select(
        "zone", "time_bin", *neighbours.NEAR_FEATURES, LABEL, "own_prediction", F.col("prediction").alias("near_prediction")
    )


def with_label_bins(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` with ``label_bin``, the bin of the zone's next cell, from which the label comes."""
    return rows.join(cells.select("zone", "time_bin", F.lead("time_bin").over(zone_order()).alias("label_bin")), ["zone", "time_bin"])


def forecast_ranges(spark: SparkSession, data_dir: str, percent: int = 87, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every test forecast with a range that shows how far to trust it, from the model's own past errors."""
    cells = trip_job.checkpoint_cells(spark, data_dir, trip_job_dir(spark, data_dir))
    return ranges.forecast_ranges(checkpoint(with_label_bins(predict_der(spark, data_dir, cutoff), cells)), percent)


def known_by_month(rows: DataFrame, month: str) -> DataFrame:
    """The rows that a model for ``month`` may learn from.

    Both the row's bin and ``label_bin``, the bin that its label comes from, lie before the month.
    """
    start = F.lit(month).cast("timestamp_ntz")
    return rows.where((F.col("time_bin") < start) & (F.col("label_bin") < start))


BACKTEST_SCHEMA = "month DATE, zone BIGINT, time_bin TIMESTAMP_NTZ, train_rows BIGINT, target_der DOUBLE, prediction DOUBLE"


def backtest_forecasts(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Every forecast as it would have been made at the time.

    Each calendar month with rows is forecast by a model of its own, fitted on what was
    known before it began; months without earlier rows have no forecasts.  A month's forecasts are
    written when its model is done, so a job that was stopped goes on with the months that are missing.
    """
    inputs = input_key(spark, data_dir), responses_key(spark, data_dir)
    out = job_dir(spark, "backtest", trip_job_dir(spark, data_dir), *inputs, *sorted(settings.items()))
    cells = trip_job.checkpoint_cells(spark, data_dir, trip_job_dir(spark, data_dir))
    # Written once, since every fit passes over its input many times.
    rows = checkpoint(with_label_bins(model_input_table(spark, data_dir), cells))
    months = sorted(r.month for r in rows.select(F.trunc("time_bin", "month").alias("month")).distinct().collect())  # 12 a year

    def forecast(month: date) -> str | None:
        path = f"{out}/{month}"
        if is_complete(spark, path):
            return path
        train = known_by_month(rows, str(month))
        known = train.count()
        if not known:
            return None
        model = model_ops.fit_surge_model(train, **settings)
        tested = model_ops.predict(model, rows.where(F.trunc("time_bin", "month") == F.lit(month)))
        write_parquet(tested.select(
            F.lit(month).alias("month"), "zone", "time_bin", F.lit(known).cast("bigint").alias("train_rows"), LABEL, "prediction"
        ), path)
        return path

    with ThreadPoolExecutor(max_workers=FOLDS_AT_ONCE) as pool:
        done = [path for path in pool.map(forecast, months) if path]
    return spark.read.schema(BACKTEST_SCHEMA).parquet(*done) if done else spark.createDataFrame([], BACKTEST_SCHEMA)


def fold_bounds(rows: DataFrame) -> list[tuple[str, str]]:
    """Start and end of the test period of each fold.

    Months are cut at their 15th.  Each half with rows is tested once, except the
    first, which has no earlier rows to train on.
    """
    month = F.trunc("time_bin", "month")
    late = F.dayofmonth("time_bin") >= 15
    halves = rows.select(
        F.when(late, F.date_add(month, 14)).otherwise(month).alias("start"),
        F.when(late, F.add_months(month, 1)).otherwise(F.date_add(month, 14)).alias("stop"),
    )
    found = sorted(halves.distinct().collect())  # 24 a year
    return [(f"{r.start} 00:00:00", f"{r.stop} 00:00:00") for r in found[1:]]


def walk_forward_evaluation(
    spark: SparkSession,
    data_dir: str,
    **settings,
) -> DataFrame:
    """Evaluate the model over successive cutoffs.

    Every fold trains on all complete model input rows before its cutoff and
    tests on those of the half month from there on (``fold_bounds``), whatever
    period the trips cover.  Features are those of the trip job; only the cut moves.  Folds
    are independent, so they are fitted concurrently from driver threads and
    Spark interleaves their jobs on the cluster.
    """
    # Written once, since every fit passes over its input many times.
    rows = checkpoint(complete_rows(with_weather(spark, data_dir, DEFAULT_CUTOFF)))
    bounds = fold_bounds(rows)

    def fold(k: int) -> tuple:
        start, stop = bounds[k]
        train = rows.where(F.col("time_bin") < ntz(start))
        test = rows.where((F.col("time_bin") >= ntz(start)) & (F.col("time_bin") < ntz(stop)))
        n_train = train.count()
        scored = scoring.baseline_score(model_ops.predict(model_ops.fit_surge_model(train, **settings), test))
        m = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("mae"),
            F.avg(F.abs(F.col(LABEL) - F.col("score"))).alias("base"),
        ).first()
        return (k + 1, start, stop, n_train, m.n, m.mae, m.base)

    with ThreadPoolExecutor(max_workers=FOLDS_AT_ONCE) as pool:
        results = list(pool.map(fold, range(len(bounds))))
    out = spark.createDataFrame(
        results,
        "fold INT, train_before STRING, test_until STRING, train_rows BIGINT, test_rows BIGINT, "
        "model_mae DOUBLE, baseline_mae DOUBLE",
    )
    return out.select(
        "fold",
        F.col("train_before").cast("timestamp_ntz").alias("train_before"),
        F.col("test_until").cast("timestamp_ntz").alias("test_until"),
        "train_rows", "test_rows", "model_mae", "baseline_mae",
    )

