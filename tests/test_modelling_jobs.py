"""The modelling jobs with a small model of two trees."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from zonecast.plans import cells, fleet, modelling
from zonecast.plans.weather import model_input_table

# A cutoff of its own, so the small model isn't taken for the one that jobs train by default.
CUTOFF = "2025-02-20 00:00:00"


@pytest.fixture(scope="module")
def trained(spark, data_root):
    """A folder whose saved model has two trees; jobs load it rather than train."""
    folder = f"{data_root}/sf0.001"
    row = modelling.train_evaluate_surge_model(spark, folder, CUTOFF, trees=2, depth=3).first()
    return folder, row


def test_forecasts_come_from_the_saved_model(spark, trained):
    folder, metrics = trained
    saved = modelling.saved_model(spark, folder, cutoff=CUTOFF)
    assert saved.stages[-1].getNumTrees == 2
    found = modelling.predict_der(spark, folder, cutoff=CUTOFF).collect()
    test = model_input_table(spark, folder, cutoff=CUTOFF).where("split = 'test'").select("zone", "time_bin", "target_der").collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted(map(tuple, test))
    errors = [abs(r.target_der - r.prediction) for r in found]
    assert metrics.test_rows == len(found) and math.isclose(metrics.mae, sum(errors) / len(errors))
    compared = modelling.model_vs_baseline_mae(spark, folder, cutoff=CUTOFF).first()
    assert compared.test_rows == len(found) and math.isclose(compared.model_mae, metrics.mae)

    zones = fleet.forecast_error_by_zone(spark, folder, cutoff=CUTOFF).collect()
    assert sum(r.test_rows for r in zones) == len(found)
    assert math.isclose(sum(r.baseline_mae * r.test_rows for r in zones) / len(found), compared.baseline_mae)


def test_labels_follow_the_forecasts(spark, trained):
    folder, _ = trained
    labelled = modelling.model_forecast_labels(spark, folder, cutoff=CUTOFF)
    assert labelled.where((F.col("prediction") >= 2) != (F.col("surge_level") == "Extreme Surge")).count() == 0
    latest = modelling.next_bin_model_forecast(spark, folder, cutoff=CUTOFF)
    assert latest.count() == latest.select("zone").distinct().count() > 0
    scenarios = modelling.score_scenarios_with_model(spark, folder, cutoff=CUTOFF)
    assert scenarios.where(F.abs(F.col("hour_sin")) > 1).count() == 0 and scenarios.count() > 0


def test_reports_on_the_saved_model(spark, trained):
    folder, metrics = trained
    hits = fleet.surge_episode_forecast_hits(spark, folder, cutoff=CUTOFF).collect()
    assert hits and all(r.flagged <= r.with_forecast <= r.episodes for r in hits)
    signals = fleet.driver_signals(spark, folder, cutoff=CUTOFF)
    assert signals.where("prediction < 1.5 OR zone IN (264, 265) OR travel_s > 900").count() == 0
    sent = fleet.driver_assignment(spark, folder, cutoff=CUTOFF)
    assert sent.select("zone", "time_bin").distinct().count() == signals.count() and sent.where("drivers > wanted").count() == 0
    inputs = fleet.model_input_importance(spark, folder, cutoff=CUTOFF).collect()
    assert len(inputs) == 8 and all(math.isclose(r.mae, metrics.mae) for r in inputs)


def test_every_episode_after_the_cutoff_counts(spark, trained):
    folder, _ = trained
    hits = fleet.surge_episode_forecast_hits(spark, folder, cutoff=CUTOFF).collect()
    lengths = [r.cells for r in cells.surge_episodes(spark, folder).where(F.col("start_bin") > CUTOFF).collect()]
    assert {r.min_bins: r.episodes for r in hits} == {n: sum(m >= n for m in lengths) for n in lengths}


def test_ranges_and_near_zones(spark, trained):
    folder, metrics = trained
    forecasts = {(r.zone, r.time_bin): r.prediction for r in modelling.predict_der(spark, folder, cutoff=CUTOFF).collect()}
    ranged = modelling.forecast_ranges(spark, folder, cutoff=CUTOFF).collect()
    assert {(r.zone, r.time_bin): r.prediction for r in ranged} == forecasts and len(ranged) == metrics.test_rows
    assert all((r.half_width is None) == (r.known_errors < 7) for r in ranged) and any(r.held for r in ranged)
    near = modelling.near_zone_forecasts(spark, folder, CUTOFF, trees=2, depth=3).collect()
    assert {(r.zone, r.time_bin): r.own_prediction for r in near} == forecasts and len(near) == metrics.test_rows
    assert any(r.near_demand for r in near) and all(math.isfinite(r.near_prediction) for r in near)


def test_folds_of_any_period(spark):
    bins = ["2025-12-03 10:00:00", "2025-12-15 00:00:00", "2025-12-31 23:45:00", "2026-02-14 23:45:00"]
    rows = spark.createDataFrame([(b,) for b in bins], "time_bin string").select(F.col("time_bin").cast("timestamp_ntz"))
    assert modelling.fold_bounds(rows) == [("2025-12-15 00:00:00", "2026-01-01 00:00:00"), ("2026-02-01 00:00:00", "2026-02-15 00:00:00")]
    assert modelling.fold_bounds(rows.limit(0)) == []


def test_each_row_after_the_first_half_month_is_tested_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    folds = modelling.walk_forward_evaluation(spark, folder, trees=2, depth=2).orderBy("fold").collect()
    rows = model_input_table(spark, folder)
    assert folds[0].train_rows == rows.where("time_bin < '2025-01-15'").count()
    assert folds[0].train_rows + sum(r.test_rows for r in folds) == rows.count()


def test_both_clocks_are_tested_on_the_same_rows(spark, data_root):
    found = {r.weather_clock: r for r in modelling.local_weather_model_test(spark, f"{data_root}/sf0.001", CUTOFF, trees=2, depth=2).collect()}
    utc, local = found["utc"], found["local"]
    assert (utc.train_rows, utc.test_rows) == (local.train_rows, local.test_rows) and utc.test_rows > 0
    assert math.isfinite(utc.mae) and math.isfinite(local.mae) and utc.mae != local.mae
