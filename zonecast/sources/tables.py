"""Tables the jobs write and read back: the cells checkpoint and the two splits.

The train and test splits are datasets of their own, ``split=train`` and
``split=test``, in one folder for each run.  Within a split,
rows are partitioned into a fixed number of zone groups (zone modulo
``ZONE_GROUPS``) and sorted by zone and time, so each zone's series sits in one
file per split and a refresh rewrites only the groups of the zones it touched.
The group count is fixed, so the number of folders does not grow with the
data.  Readers accept a split only when Spark's commit marker shows that its
write finished; a split without rows reads as empty.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.splits import SPLITS
from zonecast.storage import is_complete, write_parquet

CELLS_SCHEMA = (
    "time_bin TIMESTAMP_NTZ, zone BIGINT, demand BIGINT, supply BIGINT, "
    "supply_elasticity DOUBLE, der DOUBLE"
)

CELLS_COLUMNS = ("time_bin", "zone", "demand", "supply", "supply_elasticity", "der")

LABELLED_COLUMNS = (
    "zone", "time_bin", "demand", "supply", "supply_elasticity", "der",
    "target_der", "der_lag_1", "der_lag_2", "demand_velocity", "demand_velocity_lag_1",
)
LABELLED_SCHEMA = (
    "time_bin TIMESTAMP_NTZ, demand BIGINT, supply BIGINT, supply_elasticity DOUBLE, "
    "der DOUBLE, target_der DOUBLE, der_lag_1 DOUBLE, der_lag_2 DOUBLE, "
    "demand_velocity BIGINT, demand_velocity_lag_1 BIGINT, zone BIGINT, zone_group INT"
)

ZONE_GROUPS = 16


def zone_group(zone: Column) -> Column:
    """Storage group of a zone: zone modulo ``ZONE_GROUPS``."""
    return F.pmod(zone, F.lit(ZONE_GROUPS)).cast("int")

TRIP_JOB = "the trip job (trips_to_labelled_splits)"


class MissingDatasetError(FileNotFoundError):
    """A dataset a job needs has not been written, or its write did not finish."""


def write_cells(cells: DataFrame, path: str) -> None:
    """Write the cells checkpoint, replacing any earlier output at ``path``."""
    write_parquet(cells.select(*CELLS_COLUMNS), path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Cells read back from a finished checkpoint write."""
    if not is_complete(spark, path):
        raise MissingDatasetError(f"cells checkpoint at {path} is missing or incomplete")
    return spark.read.schema(CELLS_SCHEMA).parquet(path)


def _grouped_write(rows: DataFrame, path: str, groups_only: bool, by: tuple[str, ...] = ()) -> None:
    """Write ``rows`` partitioned by ``by`` and zone group, sorted by zone and time.

    The sort starts with the partition columns, so Spark's writer keeps it.
    With ``groups_only`` only the partitions present in ``rows`` are replaced.
    Rows come from a window over each zone, so a zone's series is in one task
    already (and goes to one file per partition folder) without another shuffle.
    """
    grouped = rows.withColumn("zone_group", zone_group(F.col("zone")))
    laid_out = grouped.sortWithinPartitions(*by, "zone_group", "zone", "time_bin")
    writer = laid_out.write.mode("overwrite").partitionBy(*by, "zone_group")
    if groups_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_split(rows: DataFrame, path: str, zones_only: bool = False) -> None:
    """Write one table of feature rows partitioned by zone group.

    With ``zones_only`` only the zone groups present in ``rows`` are replaced;
    other groups keep their files, so ``rows`` must hold every row of each
    group it touches.
    """
    _grouped_write(rows.select(*LABELLED_COLUMNS), path, zones_only)


def write_splits(labelled: DataFrame, splits_dir: str, groups_only: bool = False) -> None:
    """Write the train and test rows of ``labelled``, in one pass over them.

    Earlier output is replaced, so a smaller rerun leaves no stale rows, and a
    split without rows is written empty.  With ``groups_only`` only the zone
    groups present in ``labelled`` are replaced.
    """
    _grouped_write(labelled.select("split", *LABELLED_COLUMNS), splits_dir, groups_only, by=("split",))
    for split in SPLITS:
        if not _exists(labelled.sparkSession, split_path(splits_dir, split)):
            write_split(labelled.limit(0), split_path(splits_dir, split))


def _exists(spark: SparkSession, path: str) -> bool:
    """True when the folder ``path`` is there; only its listing is read."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def split_path(splits_dir: str, split: str) -> str:
    return f"{splits_dir.rstrip('/')}/split={split}"


def splits_complete(spark: SparkSession, splits_dir: str) -> bool:
    """True when both splits were written to the end."""
    return is_complete(spark, splits_dir) and all(_exists(spark, split_path(splits_dir, split)) for split in SPLITS)


def read_split(spark: SparkSession, splits_dir: str, split: str) -> DataFrame:
    """One split's rows; a finished write without rows reads as empty."""
    if split not in SPLITS:
        raise ValueError(f"split must be one of {SPLITS}, not {split!r}")
    path = split_path(splits_dir, split)
    if not (is_complete(spark, splits_dir) and _exists(spark, path)):
        raise MissingDatasetError(
            f"{split} dataset not found under {splits_dir} (or its write did not finish); "
            f"run {TRIP_JOB} first"
        )
    rows = spark.read.schema(LABELLED_SCHEMA).parquet(path)
    return rows.select(F.lit(split).alias("split"), *LABELLED_COLUMNS)


def read_splits(spark: SparkSession, splits_dir: str) -> DataFrame:
    """Both written splits with a ``split`` column; fails clearly when one is missing."""
    train = read_split(spark, splits_dir, "train")
    test = read_split(spark, splits_dir, "test")
    return train.unionByName(test)
