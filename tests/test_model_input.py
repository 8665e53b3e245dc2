"""From twelve trips and two days of weather to model input, worked by hand."""

from __future__ import annotations

import math

import pytest
from trip_files import ts

from zonecast.plans import weather as jobs

NIGHT, MIDNIGHT = ts("2025-02-14 23:45:00"), ts("2025-02-15 00:00:00")
LATE = (math.sin(2 * math.pi * 23 / 24), math.cos(2 * math.pi * 23 / 24))


@pytest.fixture()
def folder(spark, golden_dir) -> str:
    """The trips, and weather of 14 and 15 February; no reading after 00:00 of the 15th."""
    day = 1739491200
    hours = [float(h) for h in range(24)]
    payloads = [(day, day + 86400, 40.7, -74.0, hours, [h / 10 for h in hours]), (day + 86400, day + 90000, 40.7, -74.0, [5.0], [0.5])]
    schema = "start_s BIGINT, end_s BIGINT, latitude DOUBLE, longitude DOUBLE, temperature_2m ARRAY<DOUBLE>, precipitation ARRAY<DOUBLE>"
    spark.createDataFrame(payloads, schema).write.parquet(f"{golden_dir}/weather_payloads.parquet")
    return golden_dir


def test_rows_get_the_weather_of_their_bin(spark, folder):
    found = {(r.zone, r.time_bin): (r.temp, r.precip) for r in jobs.join_weather(spark, folder).collect()}
    assert len(found) == 7
    assert found[1, ts("2025-02-14 23:15:00")] == found[1, NIGHT] == (23.0, 2.3)
    assert found[1, MIDNIGHT] == found[2, MIDNIGHT] == (5.0, 0.5)


def test_hours_lie_on_a_circle(spark, folder):
    found = {r.time_bin: (r.hour, r.hour_sin, r.hour_cos) for r in jobs.cyclical_hour(spark, folder).collect()}
    assert found[MIDNIGHT] == (0, 0.0, 1.0)
    assert found[NIGHT] == pytest.approx((23, *LATE))


def test_only_rows_with_all_features_stay(spark, folder):
    # A zone's first two cells have no lags, and its last has no label.
    found = {tuple(r) for r in jobs.drop_incomplete(spark, folder).collect()}
    assert found == {("train", 1, NIGHT), ("test", 1, MIDNIGHT), ("test", 2, MIDNIGHT)}


def test_features_stand_in_model_order(spark, folder):
    found = {(r.zone, r.time_bin): (*r.features, r.label) for r in jobs.model_matrix(spark, folder).collect()}
    assert found[1, NIGHT] == pytest.approx((2.0, 1.0, 2.0, -2.0, 1.0, 23.0, 2.3, *LATE, 2.0))
    assert found[1, MIDNIGHT] == pytest.approx((0.5, 0.5, 1.0, 1.0, -2.0, 5.0, 0.5, 0.0, 1.0, 0.0))
    assert found[2, MIDNIGHT] == pytest.approx((0.0, 0.0, 0.5, 0.0, -1.0, 5.0, 0.5, 0.0, 1.0, 1.0))
    assert len(found) == 3
