"""Scenario coercion, baseline score, surge bands and key factors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonecast.functions.parsing import field_class, leading_number
from zonecast.functions.surge import surge_action, surge_level
from zonecast.operators import scoring
from zonecast.sources.scenarios import SCENARIO_SCHEMA

# The form's default scenario and its three sample scenarios:
# elasticity, lag 1, lag 2, velocity, velocity lag, temp, precip, hour,
# then the expected score, level and factor list.
SCENARIOS = [
    ("0.8", "1.2", "1.1", "5", "3", "15", "0", "12", 0.99, "Normal", []),
    ("0.6", "1.8", "1.6", "15", "12", "10", "0", "8", 1.37, "Moderate Surge", ["morning_rush"]),
    ("0.4", "2.2", "2.0", "25", "20", "18", "0", "18", 1.65, "High Surge",
     ["evening_rush", "high_velocity", "low_supply"]),
    ("0.3", "2.5", "2.3", "30", "28", "12", "5.2", "17", 1.85, "High Surge",
     ["rain", "evening_rush", "high_velocity", "low_supply"]),
]


def _scenario_table(spark, fields):
    rows = [(i, None, None, *f) for i, f in enumerate(fields, start=1)]
    return spark.createDataFrame(rows, SCENARIO_SCHEMA)


def test_sample_scenarios(spark):
    table = _scenario_table(spark, [s[:8] for s in SCENARIOS])
    scored = scoring.with_factors(
        scoring.with_labels(scoring.baseline_score(scoring.coerce_scenarios(table)), "score"),
        as_list=True,
    )
    got = {r.scenario_id: r for r in scored.collect()}
    for i, s in enumerate(SCENARIOS, start=1):
        assert got[i].score == pytest.approx(s[8], abs=1e-9)
        assert got[i].surge_level == s[9]
        assert got[i].factors == s[10]


# Typed text and the number the form reads from it.  The odd strings are made
# up for the test.
COERCIONS = [
    ("1.5", 1.5), ("12abc", 12.0), (" -.5e1x", -5.0), ("1e", 1.0), ("", 0.0), ("abc", 0.0),
    ("NaN", 0.0), (None, 0.0), ("Infinity", 0.0), ("-Infinity", 0.0), ("0x1A", 0.0),
    ("1,5", 1.0), ("１２", 0.0), ("\t 7", 7.0), ("\u00a08", 8.0), ("\ufeff9", 9.0), ("\u3000\n4", 4.0),
    ("-0", 0.0), ("1e999", 0.0), ("+3", 3.0), ("5.", 5.0), (".5", 0.5), ("  0.8  ", 0.8),
    ("2.5e-1", 0.25), ("1.2.3", 1.2),
]


def test_leading_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in COERCIONS], "t STRING")
    got = [r.v for r in df.select(leading_number(F.col("t")).alias("v")).collect()]
    assert got == [v for _, v in COERCIONS]
    assert all(str(v) != "-0.0" for v in got)


def test_field_classes(spark):
    cases = [(None, "null"), ("", "blank"), ("  \t", "blank"), ("abc", "no_number"),
             ("Infinity", "no_number"), ("-Infinity", "no_number"), ("NaN", "no_number"),
             ("12abc", "trailing_text"), ("1e", "trailing_text"), ("1,5", "trailing_text"),
             ("  0.8  ", "clean"), ("7", "clean")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t STRING")
    got = [r.c for r in df.select(field_class(F.col("t")).alias("c")).collect()]
    assert got == [c for _, c in cases]


def test_band_boundaries(spark):
    values = [-1.0, 0.0, 0.8, 1.19999, 1.2, 1.5, 2.0, 7.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    got = [(r.l, r.a) for r in df.select(surge_level(F.col("v")).alias("l"),
                                         surge_action(F.col("v")).alias("a")).collect()]
    assert got == [
        ("Low Demand", "reduce_drivers"), ("Low Demand", "reduce_drivers"),
        ("Normal", "no_change"), ("Normal", "no_change"),
        ("Moderate Surge", "add_drivers"), ("High Surge", "surge_pricing"),
        ("Extreme Surge", "maximum_pricing"), ("Extreme Surge", "maximum_pricing"),
        (None, None), (None, None),
    ]


def test_factor_bounds(spark):
    cols = "precip DOUBLE, hour DOUBLE, demand_velocity DOUBLE, supply_elasticity DOUBLE"
    df = spark.createDataFrame([(1.0, 7.0, 20.0, 0.5), (1.01, 9.5, 20.5, 0.49), (0.0, 19.0, 0.0, 1.0)], cols)
    got = [tuple(r) for r in scoring.with_factors(df, as_list=True).select("factors").collect()]
    assert got == [(["morning_rush"],), (["rain", "high_velocity", "low_supply"],), (["evening_rush"],)]


def test_field_issue_counts_add_up(spark, data_root):
    from zonecast.sources.scenarios import scan_scenarios

    table = scan_scenarios(spark, f"{data_root}/sf0.01")
    report = scoring.field_issues(table).collect()
    total = table.count()
    assert len(report) == 8
    assert all(sum(r[c] for c in scoring.FIELD_CLASSES) == total for r in report)
