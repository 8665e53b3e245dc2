"""Reports checked against brute-force answers on the shared tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from zonecast.operators import cells as cell_ops
from zonecast.operators import reports
from zonecast.sources.trips import union_trips


def test_hot_zones_against_exact_counts(spark, data_root):
    trips = union_trips(spark, f"{data_root}/sf0.01")
    usable = trips.where(F.col("pickup_ts").isNotNull() & F.col("pickup_zone").isNotNull())
    exact = {r.pickup_zone: r.n for r in usable.groupBy("pickup_zone").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    got = {r.zone: r for r in reports.hot_zones(trips).collect()}
    for zone, n in exact.items():
        if n >= 0.011 * total:
            assert zone in got
        if n < 0.009 * total:
            assert zone not in got
    for zone, row in got.items():
        assert abs(row.estimated_trips - exact[zone]) <= 0.001 * total
        assert math.isclose(row.share, row.estimated_trips / total)
    # The busiest zone carries about a tenth of the ride-hail pickups.
    assert max(got.values(), key=lambda r: r.share).zone == 132


def test_der_percentiles_within_rank_tolerance(spark, data_root):
    cells = cell_ops.zone_cells(union_trips(spark, f"{data_root}/sf0.01"))
    got = {r.zone: r for r in reports.der_percentiles(cells).collect()}
    values: dict[int, list[float]] = {}
    for r in cells.select("zone", "der").collect():
        values.setdefault(r.zone, []).append(r.der)
    assert set(got) == set(values)
    for zone, ders in values.items():
        ders.sort()
        n = len(ders)
        assert got[zone].cells == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[zone].der_p50), (0.9, got[zone].der_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(ders) if d == value]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_trip_quality_on_built_records(spark):
    rows = [
        (1, "2025-01-02 10:00:00", "2025-01-02 09:00:00", 264, 5),
        (1, "2025-01-02 10:00:00", "2025-01-02 09:00:00", 264, 5),
        (2, None, "2025-01-02 09:00:00", None, 265),
        (2, "2024-12-31 23:59:59", "2025-01-01 00:10:00", 3, None),
        (6, "2025-04-01 00:00:00", "2025-04-01 00:10:00", 3, 4),
    ]
    raw = spark.createDataFrame(
        [(v, p, d, a, b) for v, p, d, a, b in rows],
        "VendorID INT, p STRING, d STRING, PULocationID BIGINT, DOLocationID BIGINT",
    ).select(
        "VendorID",
        F.col("p").cast("timestamp_ntz").alias("tpep_pickup_datetime"),
        F.col("d").cast("timestamp_ntz").alias("tpep_dropoff_datetime"),
        "PULocationID", "DOLocationID",
    )
    got = reports.trip_quality(raw, "yellow", "tpep_pickup_datetime", "tpep_dropoff_datetime").first()
    assert tuple(got) == ("yellow", 5, 1, 1, 1, 1, 3, 2, 2)
