"""Tables stored as files or folders, and results that follow replaced inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from zonecast.plans import trip_job
from zonecast.sources import tables, trips

YELLOW = "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, PULocationID INT, DOLocationID INT"
FHVHV = "pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, PULocationID BIGINT, DOLocationID BIGINT"


def trip_rows(n: int, start: dt.datetime = dt.datetime(2025, 1, 1)) -> list[tuple]:
    """One made-up trip in each of ``n`` successive quarter hours."""
    times = [start + dt.timedelta(minutes=15 * i) for i in range(n)]
    return [(t, t + dt.timedelta(minutes=5), 1, 1) for t in times]


def test_reads_files_and_folders_alike(spark, tmp_path):
    spark.createDataFrame(trip_rows(30), FHVHV).repartition(3).write.parquet(f"{tmp_path}/fhvhv_tripdata.parquet")
    spark.createDataFrame(trip_rows(5), YELLOW).toPandas().astype({"PULocationID": "int32"}).to_parquet(
        f"{tmp_path}/yellow_tripdata_2025-01.parquet", coerce_timestamps="us"
    )
    assert trips.scan_fhvhv_trips(spark, str(tmp_path)).count() == 30
    assert trips.union_trips(spark, str(tmp_path)).count() == 35


def test_absent_family_is_skipped_and_none_is_an_error(spark, tmp_path):
    with pytest.raises(trips.NoTripFilesError):
        trips.union_trips(spark, str(tmp_path))
    spark.createDataFrame(trip_rows(3), FHVHV).write.parquet(f"{tmp_path}/fhvhv_tripdata.parquet")
    assert trips.union_trips(spark, str(tmp_path)).count() == 3


def test_replaced_input_changes_the_splits_and_same_input_reuses_them(spark, tmp_path):
    data, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for n in (5, 40):
        spark.createDataFrame(trip_rows(n), FHVHV).coalesce(1).write.mode("overwrite").parquet(f"{data}/fhvhv_tripdata.parquet")
        first = trip_job.ensure_trip_job(spark, data, out)
        # The first two cells of a zone lack lags, the last one a label.
        assert tables.read_splits(spark, first).count() == n - 1
        assert trip_job.ensure_trip_job(spark, data, out) == first


def test_split_without_rows_reads_as_empty_and_a_missing_one_fails(spark, tmp_path):
    data, out = f"{tmp_path}/in", f"{tmp_path}/out"
    late = trip_rows(6, dt.datetime(2025, 3, 1))
    spark.createDataFrame(late, FHVHV).write.parquet(f"{data}/fhvhv_tripdata.parquet")
    folder = trip_job.run_trip_job(spark, data, out)
    assert tables.read_split(spark, folder, "train").count() == 0
    assert tables.read_split(spark, folder, "test").count() > 0
    with pytest.raises(tables.MissingDatasetError):
        tables.read_split(spark, f"{tmp_path}/elsewhere", "train")
