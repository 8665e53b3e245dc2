"""Cells and features on the golden trips, plus invariants on the shared tables."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from zonecast.operators import cells as cell_ops
from zonecast.operators.features import time_series_features
from zonecast.plans import trip_job
from zonecast.sources.trips import union_trips


def _t(hm: str) -> datetime:
    day = "2025-02-14" if hm >= "12:00" else "2025-02-15"
    return datetime.fromisoformat(f"{day} {hm}:00")


# zone, bin, demand, supply, elasticity, der, target, lag1, lag2, velocity, velocity lag
GOLDEN_FEATURES = [
    (1, "23:00", 2, 1, 0.5, 2.0, 1.0, None, None, None, None),
    (1, "23:15", 3, 0, 0.0, 1.0, 0.5, 2.0, None, 1, None),
    (1, "23:45", 1, 2, 2.0, 0.5, 2.0, 1.0, 2.0, -2, 1),
    (1, "00:00", 2, 1, 0.5, 2.0, 0.0, 0.5, 1.0, 1, -2),
    (1, "00:15", 0, 1, 0.0, 0.0, None, 2.0, 0.5, -2, 1),
    (2, "23:00", 1, 2, 2.0, 0.5, 0.0, None, None, None, None),
    (2, "23:15", 0, 2, 0.0, 0.0, 0.0, 0.5, None, -1, None),
    (2, "00:00", 0, 1, 0.0, 0.0, 1.0, 0.0, 0.5, 0, -1),
    (2, "00:15", 1, 0, 0.0, 1.0, None, 0.0, 0.0, 1, 0),
    (3, "23:15", 0, 1, 0.0, 0.0, None, None, None, None, None),
]


def test_golden_features(spark, golden_dir):
    feats = time_series_features(cell_ops.zone_cells(union_trips(spark, golden_dir)))
    got = sorted(tuple(r) for r in feats.collect())
    want = sorted((z, _t(b), *rest) for z, b, *rest in GOLDEN_FEATURES)
    assert got == want


def test_golden_splits(spark, golden_dir):
    cells = cell_ops.zone_cells(union_trips(spark, golden_dir))
    rows = trip_job.labelled_rows(cells, "2025-02-15 00:00:00")
    counts = {r.split: r.n for r in rows.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert counts == {"train": 5, "test": 2}
    # Zone 1's last train row takes its label from the first test cell.
    leak = rows.where((F.col("zone") == 1) & (F.col("time_bin") == _t("23:45"))).first()
    assert leak.split == "train" and leak.target_der == 2.0


def test_fused_cells_equal_joined_counts(spark, golden_dir):
    trips = union_trips(spark, golden_dir)
    fused = cell_ops.cell_counts(trips)
    joined = cell_ops.join_demand_supply(cell_ops.demand_by_zone(trips), cell_ops.supply_by_zone(trips))
    assert sorted(fused.collect()) == sorted(joined.select(*fused.columns).collect())


def test_null_pickup_zone_counts_as_supply_only(spark, golden_dir):
    cells = cell_ops.zone_cells(union_trips(spark, golden_dir))
    row = cells.where((F.col("zone") == 1) & (F.col("time_bin") == _t("23:45"))).first()
    assert (row.demand, row.supply) == (1, 2)


def test_dropoff_binning_variant(spark, golden_dir):
    cells = cell_ops.zone_cells(union_trips(spark, golden_dir), supply_time="dropoff")
    # The trip with no pickup time still arrives at zone 1 at 00:30.
    row = cells.where((F.col("zone") == 1) & (F.col("time_bin") == _t("00:30"))).first()
    assert (row.demand, row.supply) == (0, 1)
    with pytest.raises(ValueError):
        cell_ops.cell_counts(union_trips(spark, golden_dir), supply_time="arrival")


def test_bins_ignore_session_time_zone(spark, golden_dir):
    trips = union_trips(spark, golden_dir)
    before = sorted(cell_ops.zone_cells(trips).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(cell_ops.zone_cells(trips).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_cell_laws_on_shared_tables(spark, data_root):
    data = f"{data_root}/sf0.01"
    trips = union_trips(spark, data)
    cells = cell_ops.zone_cells(trips)
    sums = cells.agg(F.sum("demand"), F.sum("supply"), F.count("*")).first()
    usable = trips.where(F.col("pickup_ts").isNotNull())
    assert sums[0] == usable.where(F.col("pickup_zone").isNotNull()).count()
    assert sums[1] == usable.where(F.col("dropoff_zone").isNotNull()).count()
    assert cells.select("time_bin", "zone").distinct().count() == sums[2]
    assert cells.where((F.col("demand") == 0) & (F.col("supply") == 0)).isEmpty()


def test_fused_plan_scans_each_family_once_without_python(spark, data_root):
    df = cell_ops.zone_cells(union_trips(spark, f"{data_root}/sf0.01"))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    plan = buffer.getvalue()
    assert plan.count("FileScan parquet") == 2
    assert "Python" not in plan and "BatchEvalPython" not in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_feature_law_one_unlabelled_row_per_zone(spark, data_root):
    feats = time_series_features(cell_ops.zone_cells(union_trips(spark, f"{data_root}/sf0.01")))
    per_zone = feats.groupBy("zone").agg(F.count(F.when(F.col("target_der").isNull(), 1)).alias("n"))
    assert per_zone.where(F.col("n") != 1).isEmpty()


def test_results_ignore_shuffle_partitioning(spark, data_root):
    trips = union_trips(spark, f"{data_root}/sf0.001")
    before = sorted(time_series_features(cell_ops.zone_cells(trips)).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(time_series_features(cell_ops.zone_cells(trips.repartition(5))).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_features_use_one_window_operator(spark, data_root):
    df = time_series_features(cell_ops.zone_cells(union_trips(spark, f"{data_root}/sf0.01")))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    plan = buffer.getvalue()
    assert plan.count("Window [") == 1
    # One shuffle for the cell sums, one to gather each zone's cells.
    assert plan.count("Exchange hashpartitioning") == 2
