"""Forecast ranges and near zones on small made-up tables."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from zonecast.operators.neighbours import near_zones, with_near_cells
from zonecast.operators.ranges import forecast_ranges

START = datetime(2025, 3, 1)
SCHEMA = "zone bigint, time_bin timestamp_ntz, label_bin timestamp_ntz, target_der double, prediction double"


def plain(rows, percent):
    """The same by sorting the errors known each day."""
    found = []
    for zone, at, _, label, guess in rows:
        known = sorted(abs(r[3] - r[4]) for r in rows if r[2] < datetime(at.year, at.month, at.day))
        k = -(-percent * (len(known) + 1) // 100)
        width = known[k - 1] if k <= len(known) else None
        ends = (None, None, None) if width is None else (guess - width, guess + width, abs(label - guess) <= width)
        found.append((zone, at, label, guess, len(known), width, *ends))
    return sorted(found)


@pytest.mark.parametrize("percent", [50, 87])
def test_ranges_agree_with_sorting_all_errors(spark, percent):
    draw, rows = random.Random(3), []
    for zone in range(6):
        at = START
        while at < START + timedelta(days=9):
            # Gaps of up to two days, so labels become known late; every other error is a tie.
            later = at + timedelta(minutes=15 * draw.choice([1, 1, 2, 30, 190]))
            rows.append((zone, at, later, 1.0, draw.choice([1.5, draw.uniform(0, 3)])))
            at = later
    assert sorted(map(tuple, forecast_ranges(spark.createDataFrame(rows, SCHEMA), percent).collect())) == plain(rows, percent)


def test_no_range_while_too_little_is_known(spark):
    rows = [(1, START, START + timedelta(minutes=15), 1.0, 2.0), (1, START + timedelta(days=1), START + timedelta(days=4), 1.0, 2.5)]
    found = sorted(map(tuple, forecast_ranges(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert [r[4:] for r in found] == [(0, None, None, None, None), (1, None, None, None, None)]
    assert forecast_ranges(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_zones_are_those_that_reach_a_zone_soonest(spark):
    travel = [(2, 1, 9, 60), (3, 1, 1, 50), (4, 1, 1, 60), (264, 1, 1, 5), (1, 1, 5, 1), (1, 2, 1, 70)]
    near = near_zones(spark.createDataFrame(travel, "from_zone bigint, to_zone bigint, trips bigint, median_s bigint"), 2)
    assert sorted(map(tuple, near.collect())) == [(1, 2), (1, 3), (2, 1)]
    cells = [(1, "a", 5, 0), (2, "a", 3, 2), (3, "a", 4, 0), (4, "a", 9, 9), (3, "b", 1, 0)]
    cells = spark.createDataFrame(cells, "zone bigint, time_bin string, demand bigint, supply bigint")
    rows = cells.select("zone", "time_bin").union(spark.createDataFrame([(1, "b"), (1, "c")], "zone bigint, time_bin string"))
    found = with_near_cells(rows.where(F.col("zone") < 3), cells, near).collect()
    assert {tuple(r) for r in found} == {(1, "a", 7, 2, 3.5), (2, "a", 5, 0, 1.0), (1, "b", 1, 0, 1.0), (1, "c", 0, 0, 1.0)}
