"""Whole jobs: failure messages, restarts, incremental merges and streams."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from trip_files import GOLDEN_TRIPS, write_trips
from zonecast.operators.cells import zone_cells
from zonecast.operators.upsert import CellStore
from zonecast.plans import trip_job, upserts
from zonecast.sources import tables
from zonecast.sources.trips import NoTripFilesError, union_trips
from zonecast.streaming import jobs as stream_jobs

CUTOFF = "2025-02-15 00:00:00"


def _expected_labelled(spark, folder):
    rows = trip_job.labelled_rows(zone_cells(union_trips(spark, folder)), CUTOFF)
    return sorted(rows.select("split", *tables.LABELLED_COLUMNS).collect())


def test_no_trip_files_is_an_error(spark, tmp_path):
    empty = str(tmp_path / "empty")
    os.makedirs(empty)
    with pytest.raises(NoTripFilesError, match="no trip files"):
        union_trips(spark, empty)


def test_missing_family_is_skipped(spark, tmp_path):
    folder = str(tmp_path / "only_yellow")
    os.makedirs(folder)
    write_trips(spark, folder, "yellow", [t[1:] for t in GOLDEN_TRIPS if t[0] == "yellow"])
    assert union_trips(spark, folder).count() == 6


def test_read_splits_names_the_missing_input(spark, tmp_path):
    with pytest.raises(tables.MissingDatasetError, match="train dataset.*trip job"):
        tables.read_splits(spark, str(tmp_path / "nowhere"))


def test_trip_job_end_to_end(spark, golden_dir, tmp_path):
    out = str(tmp_path / "out")
    splits_dir = trip_job.run_trip_job(spark, golden_dir, out, CUTOFF)
    report = {r.split: (r.rows, r.columns) for r in trip_job.split_report(spark, splits_dir).collect()}
    assert report == {"train": (5, 11), "test": (2, 11)}
    back = tables.read_splits(spark, splits_dir)
    got = sorted(back.collect())
    assert got == _expected_labelled(spark, golden_dir)
    # The splits are disjoint and split exactly at the cutoff.
    assert back.select("zone", "time_bin").distinct().count() == back.count()
    edge = F.lit(CUTOFF).cast("timestamp_ntz")
    assert back.where((F.col("split") == "train") & (F.col("time_bin") >= edge)).isEmpty()
    assert back.where((F.col("split") == "test") & (F.col("time_bin") < edge)).isEmpty()


class Stop(Exception):
    pass


def test_trip_job_restart_after_stop_and_stale_output(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    out = str(tmp_path / "restart")

    # An earlier run over other data leaves its splits behind.
    other = str(tmp_path / "other")
    os.makedirs(other)
    write_trips(spark, other, "yellow", [t[1:] for t in GOLDEN_TRIPS if t[0] == "yellow"])
    write_trips(spark, other, "fhvhv", [t[1:] for t in GOLDEN_TRIPS if t[0] == "fhvhv"])
    other_splits = trip_job.run_trip_job(spark, other, out, CUTOFF)

    # The new run stops right after its cells checkpoint ...
    def stop_after_cells(stage):
        if stage == "cells":
            raise Stop()

    with pytest.raises(Stop):
        trip_job.run_trip_job(spark, folder, out, CUTOFF, on_stage=stop_after_cells)

    # ... and a half-finished split write left a stray part file in its folder.
    target = trip_job.splits_path(out, trip_job.run_key(spark, folder, CUTOFF))
    stray_dir = os.path.join(target, "split=train", "zone_group=1")
    os.makedirs(stray_dir)
    source_dir = next(
        os.path.join(root, name) for root, _, names in os.walk(other_splits)
        for name in names if name.endswith(".parquet")
    )
    shutil.copy(source_dir, os.path.join(stray_dir, "part-stale.parquet"))
    with pytest.raises(tables.MissingDatasetError):
        tables.read_splits(spark, target)

    stages = []
    splits_dir = trip_job.run_trip_job(spark, folder, out, CUTOFF, on_stage=stages.append)
    assert stages == ["cells", "splits"]
    got = sorted(tables.read_splits(spark, splits_dir).collect())
    assert got == _expected_labelled(spark, folder)


def test_cells_upsert_with_late_trip_and_repeated_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    store = CellStore(spark, str(tmp_path / "store"))
    yellow = [t[1:] for t in GOLDEN_TRIPS if t[0] == "yellow"]
    fhvhv = [t[1:] for t in GOLDEN_TRIPS if t[0] == "fhvhv"]
    write_trips(spark, landing, "fhvhv", fhvhv[:3], name="fhvhv_tripdata_1")
    upserts.merge_landed_files(spark, landing, store)
    write_trips(spark, landing, "yellow", yellow, name="yellow_tripdata_2")
    upserts.merge_landed_files(spark, landing, store)
    # A late file with trips for bins already stored.
    write_trips(spark, landing, "fhvhv", fhvhv[3:], name="fhvhv_tripdata_3")
    touched = upserts.merge_landed_files(spark, landing, store)
    assert touched is not None and touched.count() > 0
    # Nothing new: merging again changes nothing.
    assert upserts.merge_landed_files(spark, landing, store) is None
    full = zone_cells(union_trips(spark, landing))
    assert sorted(store.cells().collect()) == sorted(full.collect())
    assert store.cells().select("time_bin", "zone").distinct().count() == store.cells().count()


def test_backlog_merged_at_once_equals_file_by_file(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    yellow = [t[1:] for t in GOLDEN_TRIPS if t[0] == "yellow"]
    fhvhv = [t[1:] for t in GOLDEN_TRIPS if t[0] == "fhvhv"]
    write_trips(spark, landing, "yellow", yellow, name="yellow_tripdata_1")
    write_trips(spark, landing, "fhvhv", fhvhv, name="fhvhv_tripdata_1")
    together = CellStore(spark, str(tmp_path / "together"))
    upserts.merge_landed_files(spark, landing, together)
    one_by_one = CellStore(spark, str(tmp_path / "one_by_one"))
    from zonecast.sources.trips import landed_files, read_trip_files

    for family, path in landed_files(spark, landing):
        one_by_one.merge(read_trip_files(spark, family, [path]).drop("source_name"), path)
    assert sorted(together.cells().collect()) == sorted(one_by_one.cells().collect())
    # The file-by-file store recognises the files the backlog merge recorded.
    assert all(together.is_merged(path) for _, path in landed_files(spark, landing))


def test_repeated_batch_is_not_counted_twice(spark, golden_dir, tmp_path):
    store = CellStore(spark, str(tmp_path / "store"))
    trips = union_trips(spark, golden_dir)
    assert store.merge(trips, "batch-a") is not None
    assert store.merge(trips, "batch-a") is None
    assert sorted(store.cells().collect()) == sorted(zone_cells(trips).collect())


def test_features_refresh_equals_full_rebuild(spark, data_root, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    source = f"{data_root}/sf0.001"
    trips = union_trips(spark, source)
    # Split the shared trips into an early and a late batch by row order.
    ordered = trips.withColumn("i", F.monotonically_increasing_id())
    cut = ordered.approxQuantile("i", [0.5], 0.0)[0]
    for n, part in enumerate([ordered.where(F.col("i") <= cut), ordered.where(F.col("i") > cut)]):
        rows = [(str(r.pickup_ts) if r.pickup_ts else None, str(r.dropoff_ts) if r.dropoff_ts else None,
                 r.pickup_zone, r.dropoff_zone) for r in part.collect()]
        write_trips(spark, landing, "fhvhv", rows, name=f"fhvhv_tripdata_{n}")
    got = sorted(upserts.features_refresh_after_upsert(spark, landing, CUTOFF).collect())
    assert got == _expected_labelled(spark, landing)


def test_stream_ingest_survives_restart_and_new_files(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "stream")
    os.makedirs(landing)
    yellow = [t[1:] for t in GOLDEN_TRIPS if t[0] == "yellow"]
    fhvhv = [t[1:] for t in GOLDEN_TRIPS if t[0] == "fhvhv"]
    write_trips(spark, landing, "yellow", yellow, name="yellow_tripdata_1")
    assert stream_jobs.ingest_trips(spark, landing, out).count() == 6
    # Restart with nothing new, then with a new file landed.
    assert stream_jobs.ingest_trips(spark, landing, out).count() == 6
    write_trips(spark, landing, "fhvhv", fhvhv, name="fhvhv_tripdata_1")
    table = stream_jobs.ingest_trips(spark, landing, out)
    assert table.count() == 12
    assert table.where(F.col("family") == "fhvhv").count() == 6


def test_stream_cells_late_record_updates_its_bin(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "stream")
    os.makedirs(landing)
    yellow = [t[1:] for t in GOLDEN_TRIPS if t[0] == "yellow"]
    fhvhv = [t[1:] for t in GOLDEN_TRIPS if t[0] == "fhvhv"]
    write_trips(spark, landing, "yellow", yellow, name="yellow_tripdata_1")
    stream_jobs.maintain_cells(spark, landing, out, features=True)
    write_trips(spark, landing, "fhvhv", fhvhv, name="fhvhv_tripdata_2")
    store = stream_jobs.maintain_cells(spark, landing, out, features=True)
    full = zone_cells(union_trips(spark, landing))
    assert sorted(store.cells().collect()) == sorted(full.collect())
    from zonecast.operators.features import time_series_features

    feats = sorted(stream_jobs.read_features(spark, out).collect())
    assert feats == sorted(time_series_features(full).select(*tables.LABELLED_COLUMNS).collect())


def test_stream_alerts_drop_cells_that_fall_back(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "alerts")
    os.makedirs(landing)
    # Zone 7 first has two requests and one arrival (DER 2), then two more
    # arrivals land (DER 2/3).
    write_trips(spark, landing, "yellow", [
        ("2025-01-05 10:01:00", "2025-01-05 10:10:00", 7, 8),
        ("2025-01-05 10:02:00", "2025-01-05 10:10:00", 7, 9),
        ("2025-01-05 10:03:00", "2025-01-05 10:10:00", 9, 7),
    ], name="yellow_tripdata_1")
    first = stream_jobs.maintain_alerts(spark, landing, out)
    assert [(r.zone, r.der) for r in first.collect()] == [(7, 2.0)]
    write_trips(spark, landing, "fhvhv", [
        ("2025-01-05 10:05:00", "2025-01-05 10:20:00", 8, 7),
        ("2025-01-05 10:06:00", "2025-01-05 10:20:00", 9, 7),
    ], name="fhvhv_tripdata_2")
    assert stream_jobs.maintain_alerts(spark, landing, out).where(F.col("zone") == 7).isEmpty()


def _assert_zone_files_ordered(spark, path: str, schema: str, keys: tuple[str, ...] = ()) -> None:
    from pyspark.sql import Window

    rows = spark.read.schema(schema).parquet(path).select(
        *keys, "zone", "time_bin",
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("pos"),
    )
    files = rows.groupBy(*keys, "zone").agg(F.countDistinct("file").alias("n"))
    assert files.where(F.col("n") != 1).isEmpty()
    order = Window.partitionBy("file").orderBy("pos")
    out_of_order = rows.select(
        "zone", "time_bin",
        F.lag("zone").over(order).alias("pz"), F.lag("time_bin").over(order).alias("pt"),
    ).where((F.col("pz") > F.col("zone")) | ((F.col("pz") == F.col("zone")) & (F.col("pt") >= F.col("time_bin"))))
    assert out_of_order.isEmpty()


def test_split_layout_keeps_each_zone_in_one_ordered_file(spark, data_root, tmp_path):
    splits_dir = trip_job.run_trip_job(spark, f"{data_root}/sf0.01", str(tmp_path / "layout"), CUTOFF)
    _assert_zone_files_ordered(spark, splits_dir, f"{tables.LABELLED_SCHEMA}, split STRING", ("split",))


def test_zone_series_layout(spark, data_root):
    from zonecast.plans import features

    df = features.zone_series(spark, f"{data_root}/sf0.01")
    assert df.where(F.col("seq") == 1).count() == df.select("zone").distinct().count()
    path = df.inputFiles()[0].rsplit("/", 1)[0]
    _assert_zone_files_ordered(
        spark, path, "zone BIGINT, time_bin TIMESTAMP_NTZ, seq BIGINT, der DOUBLE, target_der DOUBLE"
    )


def test_watermark_drops_records_later_than_the_allowance(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "watermarked")
    os.makedirs(landing)
    batches = [
        [("2025-01-05 10:00:00", "2025-01-05 10:20:00", 1, 2),
         ("2025-01-05 14:00:00", "2025-01-05 14:20:00", 1, 2)],
        [("2025-01-05 13:00:00", "2025-01-05 13:20:00", 1, 2)],
        # Arrives after the watermark (14:00 minus two hours) has passed its bin.
        [("2025-01-05 10:05:00", "2025-01-05 10:30:00", 1, 2)],
    ]
    for n, rows in enumerate(batches):
        path = write_trips(spark, landing, "yellow", rows, name=f"yellow_tripdata_{n}")
        # Files are read oldest first; give each a clearly later time.
        stamp = os.path.getmtime(path) + 60 * n
        os.utime(path, (stamp, stamp))
    cells = stream_jobs.watermarked_cells(spark, landing, out, lateness="2 hours", files_per_batch=1)
    got = {(r.time_bin.hour, r.zone): (r.demand, r.supply) for r in cells.collect()}
    # Spark drops a record once it is older than the previous batch's
    # watermark, so the third file's record never reaches its closed bin.
    assert got[(10, 1)] == (1, 0) and got[(10, 2)] == (0, 1)
    assert cells.select("time_bin", "zone").distinct().count() == cells.count()
    assert (14, 1) not in got  # still open: the watermark has not passed it


def test_a_stray_pickup_time_closes_no_bins(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "watermarked")
    os.makedirs(landing)
    for n in range(5):
        rows = [(f"2025-01-05 {8 + 2 * n + i:02}:00:00", f"2025-01-05 {8 + 2 * n + i:02}:20:00", 1, 2) for i in range(2)]
        if n == 0:
            rows.append(("2026-07-01 00:00:00", "2026-07-01 00:10:00", 3, 4))
        path = write_trips(spark, landing, "yellow", rows, name=f"yellow_tripdata_{n}")
        stamp = os.path.getmtime(path) + 60 * n
        os.utime(path, (stamp, stamp))
    cells = stream_jobs.watermarked_cells(spark, landing, out, lateness="2 hours", files_per_batch=1)
    # The newest pickup is at 17:00, so the bins that end by 15:00 are closed.
    # The strange one has cells of its own.
    assert {(r.time_bin.hour, r.zone) for r in cells.collect()} == {(hour, zone) for hour in range(8, 15) for zone in (1, 2)} | {(0, 3), (0, 4)}
    assert [(r.pickup_zone, r.dropoff_zone) for r in stream_jobs.read_strays(spark, out).collect()] == [(3, 4)]


def test_watermarked_cells_of_any_period(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "watermarked")
    os.makedirs(landing)
    days = ["2019-12-31", "2020-01-01", "2025-04-02", "2025-04-03"]
    rows = [(f"{day} {hour:02}:00:00", f"{day} {hour:02}:20:00", 1, 2) for day in days for hour in range(8, 18)]
    rows += [("2002-01-01 00:00:00", "2002-01-01 00:10:00", 3, 4), ("2031-01-01 00:00:00", "2031-01-01 00:10:00", 3, 4)]
    # The first trip of a day that has only begun.
    rows.append(("2025-04-04 00:10:00", "2025-04-04 00:20:00", 1, 2))
    write_trips(spark, landing, "yellow", rows, name="yellow_tripdata_1")
    cells = stream_jobs.watermarked_cells(spark, landing, out)
    got = {(str(r.time_bin), r.zone) for r in cells.collect()}
    strange = {(f"{year}-01-01 00:00:00", zone) for year in (2002, 2031) for zone in (3, 4)}
    assert got == {(f"{day} {hour:02}:00:00", zone) for day in days for hour in range(8, 18) for zone in (1, 2)} | strange
    assert {r.pickup_ts.year for r in stream_jobs.read_strays(spark, out).collect()} == {2002, 2031}


def test_a_quiet_month_before_busy_days_is_counted(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "watermarked")
    os.makedirs(landing)

    def day(date: str, trips: int) -> list[tuple]:
        times = [f"{date} {8 + i % 12:02}:{i * 7 % 60:02}:00" for i in range(trips)]
        return [(t, t, 1, None) for t in times]

    def counted() -> int:
        """Trips in cells or in bins that are still open."""
        cells = stream_jobs.watermarked_cells(spark, landing, out)
        last = cells.agg(F.max("time_bin")).first()[0]
        open_bins = zone_cells(union_trips(spark, landing)).where(F.col("time_bin") > F.lit(last))
        return sum(df.agg(F.sum("demand")).first()[0] or 0 for df in (cells, open_bins))

    quiet = [trip for d in range(1, 31) for trip in day(f"2025-04-{d:02}", 20)]
    busy = [trip for d in range(12, 15) for trip in day(f"2025-05-{d:02}", 2000)]
    write_trips(spark, landing, "yellow", quiet + busy, name="yellow_tripdata_1")
    assert counted() == len(quiet + busy)
    # After a restart more files show further days.
    more = [trip for d in range(15, 17) for trip in day(f"2025-05-{d:02}", 2000)] + day("2025-04-02", 5)
    write_trips(spark, landing, "yellow", more, name="yellow_tripdata_2")
    assert counted() == len(quiet + busy + more)


def test_continuous_mode_returns_a_running_query(spark, tmp_path):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "continuous")
    os.makedirs(landing)
    write_trips(spark, landing, "yellow", [t[1:] for t in GOLDEN_TRIPS if t[0] == "yellow"],
                name="yellow_tripdata_1")
    query = stream_jobs.ingest_trips(spark, landing, out, interval="1 second")
    try:
        query.processAllAvailable()
        write_trips(spark, landing, "fhvhv", [t[1:] for t in GOLDEN_TRIPS if t[0] == "fhvhv"],
                    name="fhvhv_tripdata_1")
        query.processAllAvailable()
    finally:
        query.stop()
    assert stream_jobs.read_trips(spark, out).count() == 12


def test_stream_cells_exactly_once_after_crash_between_merge_and_commit(spark, tmp_path, monkeypatch):
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "crash")
    os.makedirs(landing)
    write_trips(spark, landing, "yellow", [t[1:] for t in GOLDEN_TRIPS if t[0] == "yellow"],
                name="yellow_tripdata_1")
    write_trips(spark, landing, "fhvhv", [t[1:] for t in GOLDEN_TRIPS if t[0] == "fhvhv"],
                name="fhvhv_tripdata_1")
    original = CellStore.merge
    calls = []

    def merge_then_crash(self, trips, name):
        touched = original(self, trips, name)
        if not calls:
            calls.append(name)
            raise RuntimeError("stopped after merging, before the batch was committed")
        return touched

    monkeypatch.setattr(CellStore, "merge", merge_then_crash)
    with pytest.raises(Exception):
        stream_jobs.maintain_cells(spark, landing, out)
    monkeypatch.setattr(CellStore, "merge", original)
    store = stream_jobs.maintain_cells(spark, landing, out)
    full = zone_cells(union_trips(spark, landing))
    assert sorted(store.cells().collect()) == sorted(full.collect())


def test_replayed_batch_brings_derived_tables_up_to_date(spark, tmp_path, monkeypatch):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "cells")
    os.makedirs(landing)
    write_trips(spark, landing, "yellow", [
        (f"2025-01-05 10:{m:02d}:00", "2025-01-05 11:10:00", 7, 7) for m in (1, 16, 31, 46)
    ], name="yellow_tripdata_1")

    def stop(*_):
        raise RuntimeError("stopped between the merge and the features")

    with monkeypatch.context() as patch:
        patch.setattr(stream_jobs, "refresh_features", stop)
        with pytest.raises(Exception, match="stopped between"):
            stream_jobs.maintain_cells(spark, landing, out, features=True)
    store = stream_jobs.maintain_cells(spark, landing, out, features=True)
    assert stream_jobs.read_features(spark, out).count() == store.cells().count() == 4


def test_open_results_survive_a_rerun(spark, golden_dir, tmp_path):
    out = str(tmp_path / "out")
    first = tables.read_splits(spark, trip_job.run_trip_job(spark, golden_dir, out, CUTOFF))
    trip_job.run_trip_job(spark, golden_dir, out, CUTOFF)
    assert first.count() > 0


def test_a_split_without_rows_is_written_empty(spark, golden_dir, tmp_path):
    splits_dir = trip_job.run_trip_job(spark, golden_dir, str(tmp_path / "out"), "2030-01-01 00:00:00")
    assert tables.read_split(spark, splits_dir, "test").count() == 0 < tables.read_split(spark, splits_dir, "train").count()


def test_a_backlog_of_files_is_one_scan_per_family(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    for n in range(12):
        write_trips(spark, folder, "yellow", [("2025-01-05 10:00:00", "2025-01-05 10:20:00", 1, n)], name=f"yellow_tripdata_{n} x")
    merged = []
    merge = CellStore.merge_sources
    monkeypatch.setattr(CellStore, "merge_sources", lambda self, trips, names: merged.append((trips, names)) or merge(self, trips, names))
    store = CellStore(spark, f"{folder}/store")
    assert upserts.merge_landed_files(spark, folder, store) is not None
    (trips, names), = merged
    assert len(names) == 12 and trips._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert store.cells().agg(F.sum("demand")).first()[0] == 12
    assert upserts.merge_landed_files(spark, folder, store) is None
