"""Saved hourly weather responses.

Each row is one archive response for one location and period: the period's
start and end in Unix seconds (end exclusive) and two parallel arrays of hourly
temperature (°C) and precipitation (mm).  Responses are read from Parquet or JSON files
already saved to storage; fetching them is outside this library.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.files import files_digest, read_tables

PAYLOAD_PATTERN = "weather_payloads*.parquet"
PAYLOAD_SCHEMA = (
    "start_s BIGINT, end_s BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "temperature_2m ARRAY<DOUBLE>, precipitation ARRAY<DOUBLE>"
)


JSON_PATTERN = "weather_payloads*.json"


# Fields without which a JSON document isn't a response.
NEEDED = ("start_s", "end_s", "temperature_2m", "precipitation")


def json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses saved as JSON documents, with ``readable``.

    A document starts on a line that begins with a brace and may take one line or several.  It
    is readable if it can be parsed and has a period and both arrays.  A file is read in one piece.
    """
    files = read_tables(spark, data_dir, JSON_PATTERN, "value STRING", "text", wholetext="true")
    documents = files.select(F.explode(F.split("value", r"(?m)^(?=\s*\{)")).alias("document")).where("trim(BOTH FROM document) RLIKE '[^\\\\s]'")
    schema = f"{PAYLOAD_SCHEMA}, broken STRING"
    parsed = documents.select(F.from_json("document", schema, {"columnNameOfCorruptRecord": "broken"}).alias("r")).select("r.*")
    readable = F.col("broken").isNull()
    for name in NEEDED:
        readable &= F.col(name).isNotNull()
    return parsed.withColumn("readable", readable).drop("broken")


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All saved responses in ``data_dir``, repeats included, in whatever layout they were saved."""
    documents = json_documents(spark, data_dir).where("readable").drop("readable")
    return read_tables(spark, data_dir, PAYLOAD_PATTERN, PAYLOAD_SCHEMA).unionByName(documents)


def responses_key(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever a file of saved responses is added, removed or replaced."""
    return files_digest(spark, data_dir, PAYLOAD_PATTERN, JSON_PATTERN)
