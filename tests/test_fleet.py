"""Fleet reports on small tables with answers worked by hand."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from trip_files import ts, write_trips

from zonecast.operators import fleet
from zonecast.operators.model import fit_surge_model
from zonecast.plans import fleet as jobs
from zonecast.settings import MODEL_FEATURES

CELLS = "zone BIGINT, time_bin TIMESTAMP_NTZ, demand BIGINT, supply BIGINT, der DOUBLE"


def test_travel_times_take_the_lower_middle_trip(spark):
    rows = [(1, 2, "10:05:00"), (1, 2, "10:10:00.9"), (1, 2, "10:20:00"), (1, 2, "10:10:00.2"), (2, 1, "10:00:00.5"),
            (1, 2, "09:00:00"), (1, 2, None), (None, 2, "10:05:00"), (264, 264, "23:00:00")]
    trips = spark.createDataFrame(
        [(a, b, ts("2025-03-09 10:00:00"), d and ts(f"2025-03-09 {d}")) for a, b, d in rows],
        "pickup_zone BIGINT, dropoff_zone BIGINT, pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ",
    )
    assert {tuple(r) for r in fleet.travel_times(trips).collect()} == {(1, 2, 4, 600), (2, 1, 1, 0), (264, 264, 1, 46800)}


def test_outcomes_keep_cells_without_drivers_apart(spark):
    at, nan = "2025-01-02 10:07:00", float("nan")
    rows = [("2025-01-02 10:06:00", at, 1, 10.0, 5.0), ("2025-01-02 10:08:00", at, 1, nan, 7.0), (None, at, 2, -4.0, None), (None, None, 2, 9.0, 9.0)]
    records = spark.createDataFrame(
        [(ts(r), ts(p), z, f, d) for r, p, z, f, d in rows],
        "request_datetime TIMESTAMP_NTZ, pickup_datetime TIMESTAMP_NTZ, PULocationID BIGINT, base_passenger_fare DOUBLE, driver_pay DOUBLE",
    )
    start = ts("2025-01-02 10:00:00")
    cells = spark.createDataFrame([(1, start, 2, 1, 2.0), (2, start, 1, 0, 1.0)], CELLS)
    found = {r[0]: tuple(r)[1:] for r in fleet.outcomes_by_level(records, cells).collect()}
    assert found.pop("Extreme Surge") == (2, 60.0, 10.0, 6.0) and found.pop("No Supply") == (1, None, -4.0, None)
    assert len(found) == 4 and set(found.values()) == {(0, None, None, None)}


def test_rain_effect_counts_bins_once(spark):
    a, b, c = (ts(f"2025-01-0{d} 08:15:00") for d in (1, 2, 3))
    cells = spark.createDataFrame([(1, a, 4, 2, 2.0), (2, a, 1, 1, 1.0), (1, b, 3, 2, 1.5), (1, c, 9, 1, 9.0)], CELLS)
    weather = spark.createDataFrame([(a, 1.1), (b, 1.0), (c, float("nan"))], "time_bin TIMESTAMP_NTZ, precip DOUBLE")
    assert {tuple(r) for r in fleet.rain_effect(cells, weather).collect()} == {(8, True, 1, 5.0, 0.5), (8, False, 1, 3.0, 1.0)}


def test_weather_days_are_read_from_json_lines(spark, tmp_path):
    folder = str(tmp_path)
    write_trips(spark, folder, "yellow", [("2025-01-02 10:00:00", "2025-01-02 10:10:00", 1, 2)])
    day = 1735689600  # 2025-01-01
    def saved(start, hours, rain):
        return json.dumps({"start_s": start, "end_s": start + 3600 * hours, "latitude": 1.0, "longitude": 1.0,
                           "temperature_2m": [None] * hours, "precipitation": [0.0] * rain})
    (tmp_path / "weather_payloads.json").write_text("\n".join([saved(day, 24, 24), saved(day + 86400, 6, 6), saved(day + 2 * 86400, 24, 3)]))
    found = {tuple(r) for r in jobs.weather_days_to_fetch(spark, folder, "2025-01-01", "2025-01-03").collect()}
    assert found == {(date(2025, 1, 2), 6, 0, 2), (date(2025, 1, 3), 0, 1, 0)}


def test_forecasts_are_judged_by_zone_and_episode(spark):
    scored = spark.createDataFrame([(1, 1.0, 1.5, 1.5), (1, 1.0, 1.0, 1.0), (264, 2.0, 0.0, 1.0)], "zone BIGINT, target_der DOUBLE, prediction DOUBLE, score DOUBLE")
    assert {tuple(r) for r in fleet.error_by_zone(scored).collect()} == {(1, 2, 0.25, 0.25, False), (264, 1, 2.0, 1.0, True)}

    start, before = ts("2025-03-01 10:00:00"), ts("2025-03-01 09:45:00")
    episodes = spark.createDataFrame([(1, start, 1), (2, start, 3), (3, start, 3)], "zone BIGINT, start_bin TIMESTAMP_NTZ, cells BIGINT")
    forecasts = spark.createDataFrame([(1, before, 1.4), (2, before, 1.5), (3, start, 9.0)], "zone BIGINT, time_bin TIMESTAMP_NTZ, prediction DOUBLE")
    found = {tuple(r) for r in fleet.episode_hits(episodes, forecasts).collect()}
    assert found == {(1, 3, 2, 1, 1 / 3), (3, 2, 1, 1, 0.5)}


def test_drivers_come_from_the_nearest_spare_zone(spark):
    now = ts("2025-03-01 10:00:00")
    forecasts = spark.createDataFrame([(1, now, 1.5), (2, now, 2.0), (3, now, 1.0), (264, now, 3.0)], "zone BIGINT, time_bin TIMESTAMP_NTZ, prediction DOUBLE")
    cells = spark.createDataFrame([(z, now, 1, 1, der) for z, der in ((1, 0.1), (4, 0.5), (5, 0.5), (6, 0.8), (265, 0.1))], CELLS)
    travel = spark.createDataFrame(
        [(1, 1, 9, 10), (6, 1, 9, 20), (265, 1, 9, 30), (5, 1, 9, 900), (4, 1, 9, 900), (4, 2, 9, 901)],
        "from_zone BIGINT, to_zone BIGINT, trips BIGINT, median_s BIGINT",
    )
    found = {tuple(r) for r in fleet.nearest_spare_zone(forecasts, cells, travel).collect()}
    assert found == {(1, now, 1.5, 4, 900), (2, now, 2.0, None, None)}


def test_only_inputs_that_vary_and_count_matter(spark):
    rows = spark.range(200).select(
        (F.col("id") % 7).alias("zone"), F.timestamp_add("MINUTE", F.col("id") * 15, F.lit("2025-01-01").cast("timestamp_ntz")).alias("time_bin"),
        *(F.lit(1.0).alias(f) if f != "der_lag_1" else (F.col("id") % 5).cast("double").alias(f) for f in MODEL_FEATURES),
        (F.col("id") % 5).cast("double").alias("target_der"),
    )
    model = fit_surge_model(rows, trees=2, depth=3)
    found = {r.input: r for r in fleet.input_importance(model, rows).collect()}
    assert len(found) == 8 and len({r.mae for r in found.values()}) == 1
    assert found.pop("der_lag_1").error_rise > 0.5
    assert {r.error_rise for r in found.values()} == {0.0}
    none = fleet.input_importance(model, rows.limit(0)).collect()
    assert len(none) == 8 and {tuple(r)[1:] for r in none} == {(None, None, None)}


@pytest.mark.parametrize("job", [jobs.zone_travel_times, jobs.ride_outcomes_by_surge_level, jobs.rain_effect_by_hour])
def test_jobs_cover_the_shared_tables(spark, data_root, job):
    assert job(spark, f"{data_root}/sf0.001").count() > 0
