"""Trip files of both families as streams of records, in file order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.files import table_glob
from zonecast.sources.trips import FAMILIES, FHVHV, YELLOW, standardize


def family_stream(
    spark: SparkSession, data_dir: str, family: str, files_per_batch: int | None = None
) -> DataFrame:
    """One family's files in ``data_dir`` as a stream, with a declared schema.

    New files are picked up as they land, oldest first; a micro-batch takes all
    that have landed, or ``files_per_batch`` at most.
    """
    pattern, schema, _ = FAMILIES[family]
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_glob(data_dir, pattern))


def trip_stream(
    spark: SparkSession, data_dir: str, with_family: bool = False, files_per_batch: int | None = None
) -> DataFrame:
    """Both families' records as one stream in the common trip schema."""
    frames = [
        standardize(family_stream(spark, data_dir, fam, files_per_batch), fam, with_family)
        for fam in (YELLOW, FHVHV)
    ]
    return reduce(DataFrame.unionByName, frames)
