"""Property tests: Spark results against brute-force Python versions on random input."""

from __future__ import annotations

import math
import re
import unicodedata
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonecast.functions.parsing import leading_number
from zonecast.operators.features import time_series_features
from zonecast.operators.weather import upsample

FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

SPACES = "\t\n\x0b\x0c\r\u2028\u2029\ufeff"  # plus every Unicode space separator (Zs)
NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def brute_leading_number(text: str | None) -> float:
    """The form's rule written out by hand: skip leading white space, take the
    longest prefix that parses as a decimal number, else 0."""
    if text is None:
        return 0.0
    i = 0
    while i < len(text) and (text[i] in SPACES or unicodedata.category(text[i]) == "Zs"):
        i += 1
    best = None
    for j in range(len(text), i, -1):
        if NUMBER.fullmatch(text[i:j]):
            best = text[i:j]
            break
    if best is None:
        return 0.0
    value = float(best)
    if math.isinf(value) or math.isnan(value):
        return 0.0
    return value + 0.0


field_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,x\tabIN\u00a0\u3000\ufeff\uff11\u2028", max_size=12),
)


@FAST
@given(st.lists(field_text, min_size=1, max_size=300))
def test_leading_number_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    got = [r.v for r in df.select("i", leading_number(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [brute_leading_number(t) for t in texts]


def brute_upsample(readings):
    """For every 15-minute point from the first reading floored to the last
    floored, the latest reading at or before it."""
    readings = sorted(readings)
    def floor(t):
        return t.replace(minute=t.minute - t.minute % 15, second=0, microsecond=0)
    grid, t = [], floor(readings[0][0])
    while t <= floor(readings[-1][0]):
        grid.append(t)
        t += timedelta(minutes=15)
    out = {}
    for g in grid:
        before = [r for r in readings if r[0] <= g]
        out[g] = (before[-1][1], before[-1][2]) if before else (None, None)
    return out


reading_minutes = st.lists(st.integers(0, 5 * 24 * 60), min_size=1, max_size=40, unique=True)


@FAST
@given(reading_minutes, st.randoms())
def test_upsample_matches_brute_force(spark, minutes, rnd):
    base = datetime(2025, 1, 1)
    readings = [
        (base + timedelta(minutes=m, seconds=rnd.choice([0, 0, 30])),
         rnd.choice([None, float(rnd.randint(-5, 30))]), float(rnd.randint(0, 3)))
        for m in minutes
    ]
    readings = list({r[0]: r for r in readings}.values())
    df = spark.createDataFrame(readings, "reading_ts TIMESTAMP_NTZ, temp DOUBLE, precip DOUBLE")
    got = {r.time_bin: (r.temp, r.precip) for r in upsample(df).collect()}
    assert got == brute_upsample(readings)


cell_keys = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 200)), min_size=1, max_size=120, unique=True)


@FAST
@given(cell_keys, st.randoms())
def test_features_match_brute_force(spark, keys, rnd):
    base = datetime(2025, 1, 1)
    cells = []
    for zone, step in keys:
        d, s = rnd.randint(0, 5), rnd.randint(0, 5)
        if d == 0 and s == 0:
            d = 1
        cells.append((base + timedelta(minutes=15 * step), zone, d, s, s / d if d else 0.0, d / s if s else 1.0))
    df = spark.createDataFrame(
        cells, "time_bin TIMESTAMP_NTZ, zone BIGINT, demand BIGINT, supply BIGINT, "
        "supply_elasticity DOUBLE, der DOUBLE",
    )
    got = {(r.zone, r.time_bin): tuple(r)[6:] for r in time_series_features(df).collect()}
    want = {}
    for zone in {c[1] for c in cells}:
        series = sorted(c for c in cells if c[1] == zone)
        for i, c in enumerate(series):
            def at(k, field):
                j = i + k
                return series[j][field] if 0 <= j < len(series) else None
            dv = None if at(-1, 2) is None else c[2] - at(-1, 2)
            dv1 = None if at(-2, 2) is None else at(-1, 2) - at(-2, 2)
            want[(zone, c[0])] = (at(1, 5), at(-1, 5), at(-2, 5), dv, dv1)
    assert got == want
