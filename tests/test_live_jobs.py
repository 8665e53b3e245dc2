"""Forecasts over time and tables that streams keep current."""

from __future__ import annotations

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F
from trip_files import ts, write_trips

from zonecast.operators.cells import zone_cells
from zonecast.operators.model import predict
from zonecast.plans import modelling, streams
from zonecast.plans.weather import model_input_table, weather_to_quarter_hours
from zonecast.sources.trips import union_trips
from zonecast.streaming import jobs

# A cutoff of its own, so the small model isn't taken for the one that jobs train by default.
CUTOFF = "2025-02-21 00:00:00"


@pytest.fixture()
def landing(spark, data_root, tmp_path):
    """A folder in which trip files land one by one: (land(share), folder)."""
    source, folder = f"{data_root}/sf0.001", str(tmp_path)
    shutil.copy(f"{source}/weather_payloads.parquet", folder)

    def land(part: int) -> None:
        """One of three parts of the trips, chosen by hashing, so each touches bins of the others."""
        for family in ("yellow", "fhvhv"):
            trips = spark.read.parquet(f"{source}/{family}_tripdata.parquet")
            mine = trips.where(F.pmod(F.xxhash64(*trips.columns), F.lit(3)) == part)
            mine.coalesce(1).write.parquet(f"{folder}/{family}_tripdata_{part}.parquet")

    return land, folder


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_streamed_forecasts_equal_those_of_all_final_cells(spark, landing):
    land, folder = landing
    land(0)
    modelling.train_model(spark, folder, CUTOFF, trees=2, depth=3)
    model = modelling.saved_model(spark, folder, CUTOFF)
    weather = weather_to_quarter_hours(spark, folder)

    def derive(cells):
        return predict(model, modelling.candidate_rows(cells, weather)).select("zone", "time_bin", "prediction")

    out, schema = f"{folder}/out", "zone BIGINT, time_bin TIMESTAMP_NTZ, prediction DOUBLE"
    for part in range(3):
        if part:
            land(part)
        found = jobs.maintain_by_zone(spark, folder, out, derive, schema, files_per_batch=1)
        assert rows(found) == rows(derive(zone_cells(union_trips(spark, folder))))
    assert rows(jobs.maintain_by_zone(spark, folder, out, derive, schema)) == rows(found)


def test_the_forecast_job_uses_the_saved_model(spark, landing):
    land, folder = landing
    land(1)
    modelling.train_model(spark, folder, CUTOFF, trees=2, depth=3)
    found = streams.stream_surge_forecasts(spark, folder, CUTOFF, files_per_batch=1)
    latest = modelling.next_bin_model_forecast(spark, folder, "2100-01-01 00:00:00", CUTOFF)
    assert latest.count() > 0 and latest.join(found, ["zone", "time_bin", "prediction", "surge_level", "action"], "left_anti").count() == 0


def test_a_stop_after_the_merge_loses_nothing(spark, tmp_path):
    folder = str(tmp_path)
    write_trips(spark, folder, "yellow", [("2025-01-01 10:00:00", "2025-01-01 10:10:00", 1, 2)] * 3)
    calls = []

    def failing(cells):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped")
        return cells.select("zone", "demand")

    out, schema = f"{folder}/out", "zone BIGINT, demand BIGINT"
    with pytest.raises(Exception, match="stopped"):
        jobs.maintain_by_zone(spark, folder, out, failing, schema)
    assert jobs.read_by_zone(spark, out, schema).count() == 0
    assert rows(jobs.maintain_by_zone(spark, folder, out, failing, schema)) == [(1, 3), (2, 0)]


def test_late_records_join_split_and_end_episodes(spark, tmp_path):
    folder = str(tmp_path)

    def asks(minute: str, n: int = 2, zone: int = 1):
        return [(f"2025-01-01 10:{minute}:00", f"2025-01-01 10:{minute}:30", zone, None)] * n

    def arrives(minute: str, n: int = 1, zone: int = 1):
        return [(f"2025-01-01 10:{minute}:00", f"2025-01-01 10:{minute}:30", None, zone)] * n

    at = {minute: ts(f"2025-01-01 10:{minute}:00") for minute in ("00", "15", "30", "45")}

    def found():
        return rows(streams.jobs.maintain_by_zone(spark, folder, f"{folder}/out", streams.episodes_with_end, streams.EPISODE_SCHEMA))

    write_trips(spark, folder, "yellow", asks("00") + arrives("00") + asks("30") + arrives("30") + asks("00", 3, 2) + arrives("00", 1, 2), "yellow_tripdata_1")
    assert found() == [(1, at["00"], at["00"], 1, 2.0, False), (1, at["30"], at["30"], 1, 2.0, True), (2, at["00"], at["00"], 1, 3.0, True)]
    write_trips(spark, folder, "yellow", asks("15", 3) + arrives("15"), "yellow_tripdata_2")
    assert found() == [(1, at["00"], at["30"], 3, 3.0, True), (2, at["00"], at["00"], 1, 3.0, True)]
    write_trips(spark, folder, "yellow", arrives("15", 9) + arrives("45"), "yellow_tripdata_3")
    assert found() == [(1, at["00"], at["00"], 1, 2.0, False), (1, at["30"], at["30"], 1, 2.0, False), (2, at["00"], at["00"], 1, 3.0, True)]
    write_trips(spark, folder, "yellow", arrives("00", 9, 2), "yellow_tripdata_4")
    assert found() == [(1, at["00"], at["00"], 1, 2.0, False), (1, at["30"], at["30"], 1, 2.0, False)]


def test_models_learn_only_what_was_known(spark):
    schema = "zone BIGINT, time_bin TIMESTAMP_NTZ, label_bin TIMESTAMP_NTZ"
    known = [(1, ts("2025-01-05 10:00:00"), ts("2025-01-05 10:15:00")), (2, ts("2025-01-31 23:30:00"), ts("2025-01-31 23:45:00"))]
    later = [(1, ts("2025-01-31 23:45:00"), ts("2025-02-01 00:00:00")), (3, ts("2025-01-02 10:00:00"), ts("2025-03-01 00:00:00")), (1, ts("2025-02-01 00:00:00"), ts("2025-02-01 00:15:00"))]
    assert rows(modelling.known_by_month(spark.createDataFrame(known + later, schema), "2025-02-01")) == known


def test_each_month_is_forecast_by_what_came_before(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = modelling.backtest_forecasts(spark, folder, trees=2, depth=2)
    assert found.columns == ["month", "zone", "time_bin", "train_rows", "target_der", "prediction"]
    inputs = model_input_table(spark, folder).withColumn("month", F.trunc("time_bin", "month"))
    first = inputs.agg(F.min("month")).first()[0]
    expected = inputs.where(F.col("month") > F.lit(first)).select("month", "zone", "time_bin", "target_der")
    assert rows(found.select("month", "zone", "time_bin", "target_der")) == rows(expected)
    counts = {r.month: r.train_rows for r in found.select("month", "train_rows").distinct().collect()}
    assert all(0 < n <= inputs.where(F.col("month") < F.lit(month)).count() for month, n in counts.items()) and date(2025, 2, 1) in counts
    assert found.where("prediction IS NULL OR isnan(prediction)").count() == 0
    files = sorted(found.inputFiles())
    assert sorted(modelling.backtest_forecasts(spark, folder, trees=2, depth=2).inputFiles()) == files  # finished months aren't fitted again
