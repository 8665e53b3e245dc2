"""Forecast scenarios typed into the form, one row per submission.

The eight input fields arrive as raw text, exactly as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.sources.files import read_tables

SCENARIO_PATTERN = "scenarios*.parquet"

INPUT_FIELDS = (
    "supply_elasticity", "der_lag_1", "der_lag_2", "demand_velocity",
    "demand_velocity_lag_1", "temp", "precip", "hour",
)

SCENARIO_SCHEMA = "scenario_id BIGINT, label STRING, submitted_at TIMESTAMP_NTZ, " + ", ".join(
    f"{name} STRING" for name in INPUT_FIELDS
)


def scan_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """All submitted scenarios in ``data_dir``."""
    return read_tables(spark, data_dir, SCENARIO_PATTERN, SCENARIO_SCHEMA)
