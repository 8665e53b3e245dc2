"""Trip files of the two families, read with declared schemas.

Street-hail ("yellow") files name their times ``tpep_pickup_datetime`` and
``tpep_dropoff_datetime``; ride-hail ("fhvhv") files use ``pickup_datetime``
and ``dropoff_datetime``.  Both carry ``PULocationID`` and ``DOLocationID``,
stored as 32-bit integers in some files and 64-bit in others.  A declared
schema with 64-bit zone ids reads both widths, avoids per-file inference and
lets the Parquet scan read only the four columns the jobs use.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.files import read_tables

YELLOW = "yellow"
FHVHV = "fhvhv"

# Table-name pattern, schema and (pickup, dropoff) time columns of each family.
FAMILIES = {
    YELLOW: (
        "yellow_tripdata*.parquet",
        "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
        "PULocationID BIGINT, DOLocationID BIGINT",
        ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    ),
    FHVHV: (
        "fhvhv_tripdata*.parquet",
        "pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, "
        "PULocationID BIGINT, DOLocationID BIGINT",
        ("pickup_datetime", "dropoff_datetime"),
    ),
}

TRIP_SCHEMA = (
    "pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ, pickup_zone BIGINT, dropoff_zone BIGINT"
)


class NoTripFilesError(FileNotFoundError):
    """Raised when no family has any trip file in the input folder."""


def scan_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """All records of one family's files in ``data_dir``, four columns, as stored.

    A folder with no file of the family gives an empty result, not an error.
    """
    pattern, schema, _ = FAMILIES[family]
    return read_tables(spark, data_dir, pattern, schema)


def scan_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-hail records: pickup and dropoff times and zones (64-bit)."""
    return scan_family(spark, data_dir, YELLOW)


def scan_fhvhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride-hail records: pickup and dropoff times and zones."""
    return scan_family(spark, data_dir, FHVHV)


def standardize(df: DataFrame, family: str, with_family: bool = True, keep: tuple[Column, ...] = ()) -> DataFrame:
    """Rename a family's columns to the common trip schema; values pass unchanged, columns to ``keep`` follow."""
    pickup, dropoff = FAMILIES[family][2]
    cols = [
        F.col(pickup).alias("pickup_ts"),
        F.col(dropoff).alias("dropoff_ts"),
        F.col("PULocationID").cast("bigint").alias("pickup_zone"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_zone"),
    ]
    if with_family:
        cols.insert(0, F.lit(family).alias("family"))
    return df.select(*cols, *keep)


def present_families(
    spark: SparkSession, data_dir: str, families: tuple[str, ...] = (YELLOW, FHVHV)
) -> list[tuple[str, DataFrame]]:
    """The families that have at least one file in ``data_dir``, with their scans.

    Only the file listing is consulted; no data is read.
    """
    found = []
    for family in families:
        df = scan_family(spark, data_dir, family)
        if df.inputFiles():
            found.append((family, df))
    return found


def standardize_trips(
    spark: SparkSession, data_dir: str, families: tuple[str, ...] = (YELLOW, FHVHV)
) -> DataFrame:
    """Both families in the common schema, tagged with ``family``; repeats kept."""
    frames = [standardize(df, fam) for fam, df in present_families(spark, data_dir, families)]
    if not frames:
        return spark.createDataFrame([], "family STRING, " + TRIP_SCHEMA)
    return reduce(DataFrame.unionByName, frames)


def union_trips(
    spark: SparkSession, data_dir: str, families: tuple[str, ...] = (YELLOW, FHVHV)
) -> DataFrame:
    """One trip table: union all of the families present, duplicates kept.

    Raises ``NoTripFilesError`` when no family has files, so a wrong folder is
    never mistaken for a quiet period.
    """
    found = present_families(spark, data_dir, families)
    if not found:
        patterns = ", ".join(FAMILIES[f][0] for f in families)
        raise NoTripFilesError(f"no trip files ({patterns}) found in {data_dir}")
    frames = [standardize(df, fam, with_family=False) for fam, df in found]
    return reduce(DataFrame.unionByName, frames)


# Every column of each family's published record layout, for reports that
# compare whole records.  Zone ids are widened to 64 bits as in the scans.
RECORD_SCHEMAS = {
    YELLOW: (
        "VendorID INT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
        "passenger_count BIGINT, trip_distance DOUBLE, RatecodeID BIGINT, "
        "store_and_fwd_flag STRING, PULocationID BIGINT, DOLocationID BIGINT, "
        "payment_type BIGINT, fare_amount DOUBLE, tip_amount DOUBLE, total_amount DOUBLE, "
        "congestion_surcharge DOUBLE, Airport_fee DOUBLE"
    ),
    FHVHV: (
        "hvfhs_license_num STRING, dispatching_base_num STRING, originating_base_num STRING, "
        "request_datetime TIMESTAMP_NTZ, on_scene_datetime TIMESTAMP_NTZ, "
        "pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, "
        "PULocationID BIGINT, DOLocationID BIGINT, trip_miles DOUBLE, trip_time BIGINT, "
        "base_passenger_fare DOUBLE, tips DOUBLE, driver_pay DOUBLE, shared_request_flag STRING"
    ),
}


def scan_records(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """Every column of one family's records, read with the declared layout."""
    pattern = FAMILIES[family][0]
    return read_tables(spark, data_dir, pattern, RECORD_SCHEMAS[family])


def landed_files(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """(family, file) for every trip file in ``data_dir``, in file-name order.

    Only the file listing is consulted; no data is read.
    """
    files = [
        (family, f) for family, df in present_families(spark, data_dir) for f in df.inputFiles()
    ]
    return sorted(files, key=lambda item: item[1])


def read_trip_files(spark: SparkSession, family: str, paths: list[str]) -> DataFrame:
    """Landed files of one family in the common trip schema, with each row's file as ``source_name``."""
    # Listed names have escaped characters, as has the name that a row's file is given.
    rows = spark.read.schema(FAMILIES[family][1]).parquet(*map(unquote, paths))
    return standardize(rows, family, with_family=False, keep=(F.input_file_name().alias("source_name"),))
