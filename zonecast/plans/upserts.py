"""Incremental jobs: merge landed trip files into a cells table and keep the
labelled splits equal to a full rebuild, as functions of (spark, data_dir).

Each landed trip file is one batch with its own delta; a file already merged
is skipped, so rerunning the job after new files land merges only the new
ones.  A backlog of new files is merged in one pass, with one scan per family.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.upsert import CellStore, refresh_splits
from zonecast.plans.cells import ZONE_IMBALANCE_CELLS_SQL, trip_job_dir
from zonecast.plans.features import TRIPS_TO_LABELLED_SPLITS_SQL
from zonecast.settings import DEFAULT_CUTOFF
from zonecast.sources import tables
from zonecast.sources.trips import landed_files, read_trip_files
from zonecast.storage import is_complete, job_dir


def merge_landed_files(spark: SparkSession, data_dir: str, store: CellStore) -> DataFrame | None:
    """Merge every trip file in ``data_dir`` not merged yet, all in one pass.

    Each file keeps its own delta, keyed by its path, so a backlog of many
    files is one Spark job rather than one per file.  Returns the touched
    (zone, bin_date) pairs, or None when every file was merged already.
    """
    merged = {r.name for r in store.merged().select("name").collect()}
    new = [(family, path) for family, path in landed_files(spark, data_dir) if path not in merged]
    if not new:
        return None
    families = sorted({family for family, _ in new})
    frames = [read_trip_files(spark, family, [path for f, path in new if f == family]) for family in families]
    return store.merge_sources(reduce(DataFrame.unionByName, frames), [path for _, path in new])


def cells_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed trip files into the stored cells table and return it.

    Running it again with no new files changes nothing.
    """
    store = CellStore(spark, job_dir(spark, "cells_upsert", trip_job_dir(spark, data_dir)))
    merge_landed_files(spark, data_dir, store)
    return store.cells_with_level()


def _state_path(root: str) -> str:
    return f"{root}/refresh_state"


def _write_state(spark: SparkSession, root: str, state: str) -> None:
    spark.createDataFrame([(state,)], "state STRING").coalesce(1).write.mode("overwrite").json(
        _state_path(root)
    )


def _read_state(spark: SparkSession, root: str) -> str | None:
    if not is_complete(spark, _state_path(root)):
        return None
    row = spark.read.schema("state STRING").json(_state_path(root)).first()
    return row.state if row else None


def features_refresh_after_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Merge the landed trip files, then rewrite only the split rows of the zones
    they touched; returns the refreshed splits.

    A state marker records how many files the splits reflect.  It is set to
    "refreshing" before the splits change, so a stop between a merge and its
    refresh is repaired by a full rewrite on the next run.
    """
    root = job_dir(spark, "features_refresh", trip_job_dir(spark, data_dir), cutoff)
    store = CellStore(spark, f"{root}/store")
    splits_dir = f"{root}/splits"
    current = _read_state(spark, root) == str(store.merged().count()) and tables.splits_complete(spark, splits_dir)
    zones = merge_landed_files(spark, data_dir, store)
    if zones is not None or not current:
        _write_state(spark, root, "refreshing")
        refresh_splits(store.cells(), splits_dir, zones if current else None, cutoff)
        _write_state(spark, root, str(store.merged().count()))
    return tables.read_splits(spark, splits_dir)


# DuckDB SQL for the tests: after all batches are merged the results equal a
# full rebuild over every record.
CELLS_UPSERT_SQL = ZONE_IMBALANCE_CELLS_SQL
FEATURES_REFRESH_AFTER_UPSERT_SQL = TRIPS_TO_LABELLED_SPLITS_SQL
