"""Weather unpacking, stamping and upsampling on small hand-built responses."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from zonecast.operators import weather as wx
from zonecast.plans import weather as jobs
from zonecast.sources.weather import PAYLOAD_SCHEMA

START = 1735689600  # 2025-01-01 00:00 UTC
END = 1735700400  # 2025-01-01 03:00 UTC


def _payloads(spark, rows):
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def _golden(spark):
    return _payloads(spark, [(START, END, 40.7, -74.0, [1.0, None, 3.0], [0.0, 0.5, 2.0])])


def _series(df):
    return {r.time_bin: (r.temp, r.precip) for r in df.collect()}


def _bins(first: str, last: str):
    t, end = datetime.fromisoformat(first), datetime.fromisoformat(last)
    while t <= end:
        yield t
        t += timedelta(minutes=15)


def test_even_axis_carries_null_forward(spark):
    got = _series(wx.weather_series(_golden(spark)))
    want = {}
    want.update({b: (1.0, 0.0) for b in _bins("2025-01-01 00:00", "2025-01-01 00:45")})
    want.update({b: (None, 0.5) for b in _bins("2025-01-01 01:00", "2025-01-01 01:45")})
    want[datetime(2025, 1, 1, 2, 0)] = (3.0, 2.0)
    assert got == want


def test_inclusive_axis(spark):
    got = _series(wx.weather_series(_golden(spark), axis="inclusive"))
    want = {}
    want.update({b: (1.0, 0.0) for b in _bins("2025-01-01 00:00", "2025-01-01 01:15")})
    want.update({b: (None, 0.5) for b in _bins("2025-01-01 01:30", "2025-01-01 02:45")})
    want[datetime(2025, 1, 1, 3, 0)] = (3.0, 2.0)
    assert got == want and len(got) == 13


def test_missing_day_is_covered_by_previous_reading(spark):
    day = 86400
    rows = [
        (START, START + day, 0.0, 0.0, [float(h) for h in range(24)], [0.0] * 24),
        (START + 2 * day, START + 3 * day, 0.0, 0.0, [100.0 + h for h in range(24)], [1.0] * 24),
    ]
    got = _series(wx.weather_series(_payloads(spark, rows)))
    assert len(got) == 3 * 96 - 3
    assert got[datetime(2025, 1, 2, 12, 0)] == (23.0, 0.0)
    assert got[datetime(2025, 1, 3, 0, 0)] == (100.0, 1.0)


def test_off_grid_first_reading_leaves_nulls_before_it(spark):
    readings = spark.createDataFrame(
        [(datetime(2025, 1, 1, 0, 10), 1.0, 1.0), (datetime(2025, 1, 1, 0, 50), 2.0, 2.0)],
        "reading_ts TIMESTAMP_NTZ, temp DOUBLE, precip DOUBLE",
    )
    got = _series(wx.upsample(readings))
    assert got == {
        datetime(2025, 1, 1, 0, 0): (None, None),
        datetime(2025, 1, 1, 0, 15): (1.0, 1.0),
        datetime(2025, 1, 1, 0, 30): (1.0, 1.0),
        datetime(2025, 1, 1, 0, 45): (1.0, 1.0),
    }


def test_quarantine_reasons_and_duplicates(spark):
    rows = [
        (START, START, 0.0, 0.0, [1.0], [1.0]),
        (START, END, 0.0, 0.0, [], []),
        (START, END, 0.0, 0.0, [1.0, 2.0], [1.0]),
        (START, END, 0.0, 0.0, [1.0, 2.0, 3.0], [1.0, 2.0, 3.0]),
        (START, END, 0.0, 0.0, [1.0, 2.0, 3.0], [1.0, 2.0, 3.0]),
    ]
    df = _payloads(spark, rows)
    reasons = sorted(r.reason for r in wx.quarantine(df).collect())
    assert reasons == ["bad_period", "empty", "length_mismatch"]
    assert wx.readings(df).count() == 3
    axis = wx.time_axis(df).collect()
    assert len(axis) == 1 and axis[0].step_us == 3_600_000_000


def test_local_time_keeps_earlier_utc_in_repeated_hour(spark):
    series = spark.createDataFrame(
        [(datetime(2025, 11, 2, 5, 30), 1.0, 0.0), (datetime(2025, 11, 2, 6, 30), 2.0, 0.0)],
        "time_bin TIMESTAMP_NTZ, temp DOUBLE, precip DOUBLE",
    )
    got = wx.to_local_time(series, "America/New_York").collect()
    assert [(r.time_bin, r.temp) for r in got] == [(datetime(2025, 11, 2, 1, 30), 1.0)]


def test_json_payloads_give_the_same_series(spark, data_root, tmp_path):
    import os
    import shutil

    from zonecast.sources.weather import scan_payloads

    folder = str(tmp_path / "json")
    os.makedirs(folder)
    staged = str(tmp_path / "staged")
    scan_payloads(spark, f"{data_root}/sf0.001").coalesce(1).write.json(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".json"))
    shutil.copy(os.path.join(staged, part), os.path.join(folder, "weather_payloads_2025.json"))
    from_json = wx.weather_series(scan_payloads(spark, folder))
    from_parquet = wx.weather_series(scan_payloads(spark, f"{data_root}/sf0.001"))
    assert sorted(from_json.collect()) == sorted(from_parquet.collect())


def test_responses_of_every_layout_go_to_the_archive_once(spark, tmp_path):
    day = 1735689600  # 2025-01-01

    def saved(start: int, temp: list, precip: list) -> dict:
        return {"start_s": start, "end_s": start + 86400, "latitude": 40.7, "longitude": None, "temperature_2m": temp, "precipitation": precip}

    first, second, third = saved(day, [1.0, None], [0.0, 0.5]), saved(day + 86400, [2.0], [0.0]), saved(day + 172800, [3.0], [0.0])
    folder = str(tmp_path)
    (tmp_path / "weather_payloads_lines.json").write_text("\n".join(json.dumps(r) for r in (first, second, saved(day, [1.0], []))) + "\n")
    (tmp_path / "weather_payloads_indented.json").write_text(json.dumps(first, indent=2) + "\n" + json.dumps(third, indent=4) + "\n{\n \"start_s\": 1,\n")
    schema = "start_s BIGINT, end_s BIGINT, latitude DOUBLE, longitude DOUBLE, temperature_2m ARRAY<DOUBLE>, precipitation ARRAY<DOUBLE>"
    rows = [tuple(r.values()) for r in (second, second)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/weather_payloads_1.parquet")

    def archived() -> list[tuple]:
        return sorted((r.start_s, *r.temperature_2m) for r in jobs.weather_archive(spark, folder).collect())

    assert archived() == archived() == [(day, 1.0, None), (day + 86400, 2.0), (day + 172800, 3.0)]
    assert sorted(r.reason for r in jobs.weather_quarantine(spark, folder).collect()) == ["length_mismatch", "unreadable"]
    series = [jobs.weather_to_quarter_hours(spark, source).collect() for source in (folder, jobs.weather_archive_dir(spark, folder))]
    assert sorted(series[0]) == sorted(series[1]) and len(series[0]) > 0

    spark.createDataFrame([tuple(saved(day + 259200, [4.0], [0.0]).values()), rows[0]], schema).write.parquet(f"{folder}/weather_payloads_2.parquet")
    assert len(archived()) == 4


def test_stamps_of_a_long_response_are_exact(spark):
    hours = 24 * 366 + 7
    response = (1704067200, 1704067200 + 86400 * 366, 0.0, 0.0, [0.0] * hours, [0.0] * hours)
    schema = "start_s BIGINT, end_s BIGINT, latitude DOUBLE, longitude DOUBLE, temperature_2m ARRAY<DOUBLE>, precipitation ARRAY<DOUBLE>"
    found = wx.readings(spark.createDataFrame([response], schema)).select("position", "reading_ts").collect()
    start = datetime(2024, 1, 1)
    assert all(r.reading_ts == start + timedelta(microseconds=r.position * 86400 * 366 * 1_000_000 // hours) for r in found)
