"""Assignments, waits, drift and repeated rides against plain versions on made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from trip_files import ts, write_trips

from zonecast.operators import dispatch, drift, repeats, waits
from zonecast.plans import demand as demand_jobs
from zonecast.plans import fleet as jobs

CELLS = "zone BIGINT, time_bin TIMESTAMP_NTZ, demand BIGINT, supply BIGINT, der DOUBLE"
RIDES = ("hvfhs_license_num STRING, PULocationID BIGINT, DOLocationID BIGINT, trip_miles DOUBLE, "
         "pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ")


def plain_assignment(forecasts, cells, travel):
    found = []
    for now in {t for _, t, _ in forecasts}:
        here = {z: (d, s, der) for z, t, d, s, der in cells if t == now and z < 264}
        short = sorted((-p, z) for z, t, p in forecasts if t == now and p >= 1.5 and z in here)
        left = {z: s - d for z, (d, s, der) in here.items() if der < 0.8 and z not in {z for _, z in short}}
        for p, zone in short:
            demand = here[zone][0]
            wanted = missing = max(1, math.ceil(demand - demand / -p))
            sent = []
            for seconds, from_zone in sorted((m, f) for f, to, _, m in travel if to == zone and m <= 900 and f in left):
                drivers = min(missing, left[from_zone])
                if drivers:
                    sent.append((from_zone, seconds, drivers))
                    left[from_zone] -= drivers
                    missing -= drivers
            found += [(zone, now, -p, wanted, *one) for one in sent or [(None, None, 0)]]
    return sorted(found, key=str)


def test_no_driver_is_promised_twice(spark):
    draw = random.Random(2)
    bins = [ts("2025-03-01 10:00:00") + timedelta(minutes=15 * i) for i in range(6)]
    zones = [*range(1, 15), 264]
    cells = [(z, t, d := draw.randint(0, 9), s := draw.randint(0, 30), d / s if s else 1.0) for t in bins for z in zones]
    forecasts = [(z, t, draw.choice([0.5, 1.5, 2.0, 3.3])) for t in bins for z in zones]
    travel = [(a, b, 1, draw.choice([60, 300, 900, 901])) for a in zones for b in zones if draw.random() < 0.7]
    found = dispatch.assign_drivers(
        spark.createDataFrame(forecasts, "zone BIGINT, time_bin TIMESTAMP_NTZ, prediction DOUBLE"), spark.createDataFrame(cells, CELLS),
        spark.createDataFrame(travel, "from_zone BIGINT, to_zone BIGINT, trips BIGINT, median_s BIGINT"),
    )
    found = [tuple(r) for r in found.collect()]
    assert sorted(found, key=str) == plain_assignment(forecasts, cells, travel)
    spare = {(z, t): s - d for z, t, d, s, _ in cells}
    promised = Counter()
    for row in found:
        promised[row[4], row[1]] += row[6]
    assert all(n <= spare[key] for key, n in promised.items() if key[0])
    assert any(row[4] is None for row in found) and any(row[6] < row[3] for row in found if row[4])


def test_waits_of_any_period_come_from_the_summaries(spark, tmp_path):
    draw = random.Random(4)
    start = ts("2025-01-01 12:00:00")
    rows = [(start + timedelta(days=i % 3), start + timedelta(days=i % 3, seconds=int(draw.expovariate(0.01)), milliseconds=900), 7, 1) for i in range(20_000)]
    rows += [(start, start - timedelta(seconds=1), 7, 1), (None, start, 7, 1), (start, start, None, 1), (start, start + timedelta(seconds=9), 8, 1)]
    schema = "request_datetime TIMESTAMP_NTZ, pickup_datetime TIMESTAMP_NTZ, PULocationID BIGINT, DOLocationID BIGINT"
    folder = tmp_path / "fhvhv_tripdata.parquet"
    spark.createDataFrame(rows, schema).write.parquet(str(folder))

    def check(first, last):
        found = {r.zone: r for r in jobs.wait_percentiles(spark, str(tmp_path), first, last).collect()}
        for zone in found:
            known = sorted((p - r) // timedelta(seconds=1) for r, p, z, _ in rows if z == zone and r and r <= p and (first or "") <= str(p.date()) <= (last or "9"))
            assert found[zone].waits == len(known)
            for value, share in ((found[zone].p50_s, 0.5), (found[zone].p90_s, 0.9)):
                ranks = [i for i, wait in enumerate(known, 1) if wait == value]
                assert min(abs(i - math.ceil(share * len(known))) for i in ranks) <= max(1, 0.01 * len(known))
        return set(found)

    assert check(None, None) == {7, 8}
    assert check("2025-01-02", "2025-01-03") == {7}
    assert check("2026-01-01", None) == set()


def test_summaries_are_read_and_not_made_again(spark, tmp_path):
    write_trips(spark, str(tmp_path), "fhvhv", [("2025-01-01 10:00:00", "2025-01-01 10:10:00", 1, 2)])
    first = jobs.daily_wait_summaries(spark, str(tmp_path)).inputFiles()
    assert jobs.daily_wait_summaries(spark, str(tmp_path)).inputFiles() == first
    write_trips(spark, str(tmp_path), "fhvhv", [("2025-01-01 10:00:00", "2025-01-01 10:10:00", 1, 2)], name="fhvhv_tripdata_more")
    assert jobs.daily_wait_summaries(spark, str(tmp_path)).inputFiles() != first


@pytest.mark.parametrize("empty", [0.1, 0.5])
def test_drivers_settle_where_a_small_matrix_says(spark, empty):
    draw = random.Random(1)
    trips = [(a, b) for a in range(6) for b in range(1, 8) for _ in range(draw.randint(0, 4) if a != b else 9)] + [(None, 1), (1, None)]
    counts = np.zeros((8, 8))
    for a, b in trips:
        if a is not None and b is not None:
            counts[a, b] += 1
    starts = counts.sum(1)
    requests = starts / starts.sum()
    moves = np.divide(counts, starts[:, None], where=starts[:, None] > 0, out=np.zeros_like(counts))
    drivers = np.full(8, 1 / 8)
    for _ in range(1000):
        stay = np.where(starts > 0, (1 - empty) * drivers, 0)
        drivers = (stay + (1 - stay.sum()) * requests) @ moves
    found = {r.zone: r for r in drift.driver_shares(spark.createDataFrame(trips, "pickup_zone BIGINT, dropoff_zone BIGINT"), empty).collect()}
    assert len(found) == 8
    for zone, row in found.items():
        assert math.isclose(row.request_share, requests[zone], rel_tol=1e-9)
        assert math.isclose(row.driver_share, drivers[zone], rel_tol=1e-4)


def plain_rides(rows, seconds=5):
    usable = [r for r in rows if None not in r[1:] and not math.isnan(r[3])]
    ride = list(range(len(usable)))
    near = timedelta(seconds=seconds)
    for _ in usable:
        for i, a in enumerate(usable):
            for j, b in enumerate(usable):
                if a[:4] == b[:4] and abs(a[4] - b[4]) <= near and abs(a[5] - b[5]) <= near:
                    ride[i] = ride[j] = min(ride[i], ride[j])
    groups: dict = {}
    for i, r in zip(ride, usable, strict=True):
        groups.setdefault(i, []).append(r)
    return sorted(((g[0][0], g[0][1], g[0][2], min(r[4] for r in g), max(r[4] for r in g), len(g)) for g in groups.values() if len(g) > 1), key=str)


def test_repeated_rides(spark):
    draw = random.Random(8)
    at = datetime(2025, 1, 1, 9, 59, 30)
    crowd = [("A", 1, 2, 1.5, at + timedelta(seconds=draw.randint(0, 70)), at + timedelta(minutes=9, seconds=draw.randint(0, 40))) for _ in range(60)]
    rows = crowd + [
        (None, 1, 2, 1.5, at, at), (None, 1, 2, 1.5, at, at), ("", 1, 2, 1.5, at, at), ("A", 1, 2, float("nan"), at, at), ("A", 1, 2, float("nan"), at, at),
        ("B", 1, 2, 0.0, at, at), ("B", 1, 2, 0.0, at + timedelta(seconds=5), at - timedelta(seconds=5)),
        ("C", 1, 2, 0.0, at, at), ("C", 1, 2, 0.0, at + timedelta(seconds=5, microseconds=1), at), ("C", 1, None, 0.0, at, at), ("C", 1, 3, 0.0, at, at), ("C", 1, 3, 0.1, at, at),
    ]
    found = repeats.reported_twice(spark.createDataFrame(rows, RIDES))
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_rides(rows)
    assert repeats.reported_twice(spark.createDataFrame([], RIDES)).count() == 0


def test_long_trips_count_at_every_moment(spark, tmp_path):
    write_trips(spark, str(tmp_path), "yellow", [
        ("2025-01-01 10:00:00", "2025-01-04 10:00:00", 1, 2), ("2025-01-01 10:01:00", "2025-01-01 10:14:00", 1, 2),
        ("2025-01-01 10:14:00", "2025-01-01 10:15:00.5", None, 2), ("2025-01-01 10:20:00", "2025-01-01 10:00:00", 1, 2), (None, "2025-01-01 10:00:00", 1, 2),
    ])
    found = {(str(r.time_bin), r.zone): (r.from_here, r.to_here) for r in demand_jobs.trips_under_way(spark, str(tmp_path)).collect()}
    assert len(found) == 2 * 3 * 96
    assert found["2025-01-01 10:15:00", 2] == (0, 2) and found["2025-01-01 10:15:00", 1] == (1, 0)
    assert found["2025-01-04 09:45:00", 2] == (0, 1)


def test_usual_demand_with_gaps_and_days_outside_the_data(spark, tmp_path):
    def trip(text, zone):
        return (text, text, zone, None)

    write_trips(spark, str(tmp_path), "yellow", [
        trip("2025-01-29 10:00:00", 1), trip("2025-01-29 09:15:00", 1), trip("2025-01-29 09:14:00", 1),
        trip("2025-01-22 09:50:00", 1), trip("2025-01-15 20:00:00", 2), trip("2025-01-01 10:05:00", 1), trip("2025-01-01 10:15:00", 1),
    ])
    found = {(str(r.time_bin), r.zone): tuple(r)[2:] for r in demand_jobs.demand_against_usual(spark, str(tmp_path)).collect()}
    assert found["2025-01-29 10:00:00", 1] == (2, 3, 2 / 3, 3.0)
    assert found["2025-01-15 20:00:00", 2] == (1, 1, 0.0, None)
    assert found["2025-01-01 10:15:00", 1] == (2, 0, None, None)
