"""A cells table kept current as trip batches arrive.

Layout under one root folder:

* ``deltas/`` holds each merged batch's own cell counts, partitioned by
  ``source`` (a key derived from the batch's name: a trip file, or a stream
  micro-batch) and ``bin_date``.  Writing a batch's delta replaces only that
  batch's partitions, so writing it again, after a crash or a replayed
  micro-batch, leaves the same content.
* ``cells/`` holds the merged cells, partitioned by ``bin_date``.  After a
  batch lands, only the dates it touched are rebuilt: every delta of those
  dates is summed by (time_bin, zone) and the ratios recomputed.  A late trip
  for an old bin therefore updates that bin's row instead of adding a second.
* ``merged/`` lists the batches merged so far.  A batch already listed is
  skipped, so re-applying it changes nothing.

A batch is listed only after its dates are rebuilt, so a stop at any point is
repaired by running the same batch again.  Every step is a Spark job over the
batch or the touched dates; nothing is gathered on the driver but batch names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.cells import cell_counts, with_ratios, with_surge_level
from zonecast.operators.features import time_series_features
from zonecast.operators.splits import drop_unlabeled, split_by_time
from zonecast.settings import DEFAULT_CUTOFF
from zonecast.sources.tables import (
    CELLS_COLUMNS,
    MissingDatasetError,
    write_split,
    write_splits,
    zone_group,
)
from zonecast.storage import is_complete

DELTA_SCHEMA = (
    "time_bin TIMESTAMP_NTZ, zone BIGINT, demand BIGINT, supply BIGINT, source STRING, bin_date DATE"
)
STORED_CELLS_SCHEMA = (
    "time_bin TIMESTAMP_NTZ, zone BIGINT, demand BIGINT, supply BIGINT, "
    "supply_elasticity DOUBLE, der DOUBLE, bin_date DATE"
)
MERGED_SCHEMA = "source STRING, name STRING"


def source_key(name: str) -> str:
    """Short, path-safe key of a batch name."""
    return hashlib.sha1(name.encode()).hexdigest()[:20]


class CellStore:
    """Cells table maintained by merging trip batches; see the module notes."""

    def __init__(self, spark: SparkSession, root: str, supply_time: str = "pickup"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.supply_time = supply_time

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/deltas"

    @property
    def cells_path(self) -> str:
        return f"{self.root}/cells"

    @property
    def merged_path(self) -> str:
        return f"{self.root}/merged"

    def merged(self) -> DataFrame:
        """Batches merged so far: source key and batch name."""
        if not is_complete(self.spark, self.merged_path):
            return self.spark.createDataFrame([], MERGED_SCHEMA)
        return self.spark.read.schema(MERGED_SCHEMA).parquet(self.merged_path)

    def is_merged(self, name: str) -> bool:
        key = source_key(name)
        return not self.merged().where(F.col("source") == key).isEmpty()

    def merge(self, trips: DataFrame, name: str) -> DataFrame | None:
        """Merge one batch of trips (common trip schema) named ``name``.

        Returns the distinct (zone, bin_date) pairs the batch touched, or None
        when the batch was already merged.
        """
        if self.is_merged(name):
            return None
        return self.merge_sources(trips.withColumn("source_name", F.lit(name)), [name])

    def merge_sources(self, trips: DataFrame, names: list[str]) -> DataFrame:
        """Merge trips from several batches at once.

        ``trips`` carries a ``source_name`` column naming each row's batch (for
        example its file); ``names`` lists those batches.  Each batch's counts
        are kept as its own delta, so merging them together or one by one
        gives the same table, and rerunning any of them is harmless.  Returns
        the distinct (zone, bin_date) pairs touched.
        """
        keyed = trips.withColumn("source", F.substring(F.sha1(F.col("source_name")), 1, 20))
        delta = cell_counts(keyed, self.supply_time, by=("source",)).select(
            "time_bin", "zone", "demand", "supply", "source",
            F.col("time_bin").cast("date").alias("bin_date"),
        )
        (delta.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source", "bin_date").parquet(self.deltas_path))

        keys = [source_key(n) for n in names]
        deltas = self.spark.read.schema(DELTA_SCHEMA).parquet(self.deltas_path)
        mine = deltas.where(F.col("source").isin(keys))
        touched_dates = mine.select("bin_date").distinct()
        summed = (
            deltas.join(touched_dates, "bin_date", "left_semi")
            .groupBy("time_bin", "zone")
            .agg(F.sum("demand").alias("demand"), F.sum("supply").alias("supply"))
        )
        rebuilt = with_ratios(summed).select(
            *CELLS_COLUMNS, F.col("time_bin").cast("date").alias("bin_date")
        )
        (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bin_date").parquet(self.cells_path))

        self.spark.createDataFrame([(source_key(n), n) for n in names], MERGED_SCHEMA).write.mode(
            "append"
        ).parquet(self.merged_path)
        return mine.select("zone", "bin_date").distinct()

    def cells(self) -> DataFrame:
        """The merged cells: time_bin, zone, demand, supply, supply_elasticity, der."""
        # Partition-wise rewrites leave no commit marker at the table root; the
        # batch list, written after each rebuild, tells whether cells exist.
        if not is_complete(self.spark, self.merged_path):
            raise MissingDatasetError(f"no cells have been merged into {self.root}")
        return self.spark.read.schema(STORED_CELLS_SCHEMA).parquet(self.cells_path).select(
            *CELLS_COLUMNS
        )

    def cells_with_level(self) -> DataFrame:
        return with_surge_level(self.cells())


def zone_groups_of(zones: DataFrame) -> DataFrame:
    return zones.select(zone_group(F.col("zone")).alias("zone_group")).distinct()


def rows_of_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of ``df`` whose zone falls in one of ``groups``."""
    keyed = df.withColumn("zone_group", zone_group(F.col("zone")))
    return keyed.join(groups, "zone_group", "left_semi").drop("zone_group")


def refresh_features(cells: DataFrame, features_dir: str, touched_zones: DataFrame | None) -> None:
    """Rewrite the stored feature rows of the zone groups the touched zones
    belong to (all groups when ``touched_zones`` is None).

    A new or changed cell changes the label of the zone's previous cell and
    the lags of its next two, so whole zone series are recomputed; each
    group's rows only grow, so rewriting the groups present is complete.
    """
    if touched_zones is None:
        write_split(time_series_features(cells), features_dir)
        return
    groups = zone_groups_of(touched_zones)
    feats = time_series_features(rows_of_groups(cells, groups))
    write_split(feats, features_dir, zones_only=True)


def refresh_splits(
    cells: DataFrame,
    splits_dir: str,
    touched_zones: DataFrame | None,
    cutoff: str = DEFAULT_CUTOFF,
) -> None:
    """Rewrite the train and test rows of the touched zone groups (all when None).

    Each group's rows in each split only grow as cells arrive, so replacing
    the (split, group) partitions present in the new rows is complete.
    """
    source = cells if touched_zones is None else rows_of_groups(cells, zone_groups_of(touched_zones))
    labelled = drop_unlabeled(split_by_time(time_series_features(source), cutoff))
    write_splits(labelled, splits_dir, groups_only=touched_zones is not None)
