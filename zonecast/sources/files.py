"""Finds the tables of an input folder by name.

A table is one file, several files, or a folder of part files as Spark writes
them; a name pattern like ``yellow_tripdata*.parquet`` matches any mix of these.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of Spark's "binaryFile" source; content is only read where selected.
FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def read_tables(
    spark: SparkSession, data_dir: str, pattern: str, schema: str, fmt: str = "parquet", **options: str
) -> DataFrame:
    """All rows of the tables in ``data_dir`` that match; empty when none does."""
    try:
        return spark.read.schema(schema).format(fmt).options(**options).load(table_glob(data_dir, pattern))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_glob(data_dir: str, pattern: str) -> str:
    return f"{data_dir.rstrip('/')}/{pattern}"


def files_digest(spark: SparkSession, data_dir: str, *patterns: str) -> str:
    """Changes whenever a matching file is added, removed or replaced.

    Built from each file's path, length and modification time; no data is read.
    """
    digests = []
    for pattern in patterns:
        files = read_tables(spark, data_dir, pattern, FILE_SCHEMA, "binaryFile")
        one = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
        digests.append(str(files.agg(F.count("*"), F.sum(one)).first()))
    return " ".join(digests)
