"""Scoring and labelling of scenario and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.parsing import field_class, leading_number
from zonecast.functions.surge import (
    factor_flags,
    factor_list,
    heuristic_score,
    surge_action,
    surge_level,
)
from zonecast.settings import FACTOR_NAMES
from zonecast.sources.scenarios import INPUT_FIELDS

FIELD_CLASSES = ("nulls", "blank", "no_number", "trailing_text", "clean")


def coerce_scenarios(scenarios: DataFrame) -> DataFrame:
    """The eight typed fields as numbers, read the way the form reads them."""
    return scenarios.select(
        "scenario_id", *[leading_number(F.col(f)).alias(f) for f in INPUT_FIELDS]
    )


def baseline_score(df: DataFrame) -> DataFrame:
    """Add ``score``, the fixed baseline forecast."""
    return df.withColumn("score", heuristic_score(
        F.col("der_lag_1"), F.col("der_lag_2"), F.col("supply_elasticity"), F.col("demand_velocity")
    ))


def with_labels(df: DataFrame, value: str) -> DataFrame:
    """Add ``surge_level`` and ``action`` from column ``value``."""
    return df.withColumns({
        "surge_level": surge_level(F.col(value)),
        "action": surge_action(F.col(value)),
    })


def with_factors(df: DataFrame, hour: str = "hour", as_list: bool = False) -> DataFrame:
    """Add the five key factor flags (and, with ``as_list``, their names)."""
    flags = factor_flags(
        F.col("precip"), F.col(hour), F.col("demand_velocity"), F.col("supply_elasticity")
    )
    out = df.withColumns(flags)
    if as_list:
        out = out.withColumn("factors", factor_list({n: F.col(n) for n in FACTOR_NAMES}))
    return out


def field_issues(scenarios: DataFrame) -> DataFrame:
    """Per input field: how many values are null, blank, not numbers, numbers
    with trailing text, or clean.

    The eight fields are unpivoted with ``stack`` and counted in one grouped
    pass, so the report is a single scan and a tiny shuffle.
    """
    stacked = scenarios.select(
        F.inline(F.array(*[
            F.struct(F.lit(f).alias("field"), field_class(F.col(f)).alias("cls"))
            for f in INPUT_FIELDS
        ]))
    )
    counts = stacked.groupBy("field").agg(*[
        F.count(F.when(F.col("cls") == F.lit(name), True)).alias(col)
        for name, col in zip(("null", "blank", "no_number", "trailing_text", "clean"), FIELD_CLASSES)
    ])
    return counts.select("field", *[F.col(c).cast("bigint").alias(c) for c in FIELD_CLASSES])
