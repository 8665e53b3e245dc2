"""The trip job: raw trip files of both families to written train and test splits.

Stages, each restartable:

1. Scan both families with declared schemas (a missing family is skipped, no
   family at all is an error) and build the cells in one scan and one grouped
   sum.
2. Write the cells once as a checkpoint.  The checkpoint's folder is keyed by
   the input file list and parameters, so a rerun over the same inputs resumes
   from a finished checkpoint and a different input never reuses it.
3. From the written cells: per-zone features over all cells, the date split,
   and the dropping of unlabelled rows.
4. Write train and test, each complete even without rows, in one pass into a folder keyed by the
   inputs and parameters, replacing what an unfinished attempt left there; readers check
   Spark's commit marker, so they never use half-written splits.  Finished splits of the same
   inputs are kept, so results that read them stay readable during and after a rerun.

A stop at any point leaves either finished datasets or datasets without a
commit marker; rerunning replaces the latter, so the end state equals one
uninterrupted run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.cells import zone_cells
from zonecast.operators.features import time_series_features
from zonecast.operators.splits import drop_unlabeled, split_by_time, split_counts
from zonecast.settings import DEFAULT_CUTOFF
from zonecast.sources.files import files_digest
from zonecast.sources.tables import read_cells, read_splits, splits_complete, write_cells, write_splits
from zonecast.sources.trips import FAMILIES, union_trips
from zonecast.storage import is_complete


def labelled_rows(cells: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Cells to labelled feature rows with their split (features before the split)."""
    return drop_unlabeled(split_by_time(time_series_features(cells), cutoff))


def input_key(spark: SparkSession, data_dir: str) -> str:
    """Identity of the trip inputs: it changes when a trip file comes, goes or is replaced."""
    digest = files_digest(spark, data_dir, *(pattern for pattern, _, _ in FAMILIES.values()))
    return hashlib.sha1(digest.encode()).hexdigest()[:16]


def cells_checkpoint_path(
    spark: SparkSession, data_dir: str, out_dir: str, supply_time: str = "pickup"
) -> str:
    key = hashlib.sha1(f"{input_key(spark, data_dir)}|{supply_time}".encode()).hexdigest()[:16]
    return f"{out_dir.rstrip('/')}/cells/{key}"


def checkpoint_cells(
    spark: SparkSession, data_dir: str, out_dir: str, supply_time: str = "pickup",
    reuse: bool = True,
) -> DataFrame:
    """Write the cells once and continue from the written copy.

    With ``reuse`` a finished checkpoint of the same inputs is read instead of
    recomputed; an unfinished one is replaced.
    """
    path = cells_checkpoint_path(spark, data_dir, out_dir, supply_time)
    if not (reuse and is_complete(spark, path)):
        write_cells(zone_cells(union_trips(spark, data_dir), supply_time), path)
    return read_cells(spark, path)


def run_key(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, supply_time: str = "pickup"
) -> str:
    """Identity of one run: its trip inputs and parameters."""
    key = f"{input_key(spark, data_dir)}|{cutoff}|{supply_time}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def splits_path(out_dir: str, key: str) -> str:
    """Folder of the splits written by the run with ``key``.

    Keying the folder by the run's inputs and parameters means readers of one
    run never pick up files of a run over other inputs, and a rerun of the
    same run replaces exactly its own folder.
    """
    return f"{out_dir.rstrip('/')}/splits/{key}"


def run_trip_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    supply_time: str = "pickup",
    on_stage: Callable[[str], None] | None = None,
) -> str:
    """Run the whole trip job; returns the folder of the written splits.

    ``on_stage`` is called with "cells" and "splits" as each stage finishes,
    for progress reporting.  The rows and columns of each split are printed
    (``split_report`` returns them as a table).
    """
    union_trips(spark, data_dir)  # fail early and clearly when no family has files
    cells = checkpoint_cells(spark, data_dir, out_dir, supply_time)
    if on_stage:
        on_stage("cells")
    splits_dir = splits_path(out_dir, run_key(spark, data_dir, cutoff, supply_time))
    if not splits_complete(spark, splits_dir):
        write_splits(labelled_rows(cells, cutoff), splits_dir)
    if on_stage:
        on_stage("splits")
    for row in split_report(spark, splits_dir).collect():
        print(f"{row.split} split: {row.rows} rows, {row.columns} columns ({splits_dir})")
    return splits_dir


def split_report(spark: SparkSession, splits_dir: str) -> DataFrame:
    """Rows and data columns (excluding split) of each written split."""
    labelled = read_splits(spark, splits_dir)
    columns = len([c for c in labelled.columns if c != "split"])
    return split_counts(labelled).withColumn("columns", F.lit(columns).cast("int"))


def ensure_trip_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    supply_time: str = "pickup",
) -> str:
    """Folder of finished splits for these inputs, running the job only when needed."""
    splits_dir = splits_path(out_dir, run_key(spark, data_dir, cutoff, supply_time))
    if splits_complete(spark, splits_dir):
        return splits_dir
    return run_trip_job(spark, data_dir, out_dir, cutoff, supply_time)
