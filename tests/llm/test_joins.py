"""Tables with many rows are never unpacked in the driver's memory for a join."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonecast.llm import simhash
from zonecast.llm.tables import BROADCAST_ROWS, joinable, written


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_short_tables_are_broadcast(spark):
    large = spark.range(10 * BROADCAST_ROWS)
    short, long = (written(spark.range(n), "numbers") for n in (BROADCAST_ROWS, BROADCAST_ROWS + 1))
    assert "BroadcastHashJoin" in plan(large.join(joinable(short), "id"))
    assert "BroadcastHashJoin" not in plan(large.join(joinable(long), "id"))


def test_the_search_for_close_fingerprints_broadcasts_neither_side(spark):
    distinct = written(spark.range(500).select(F.xxhash64("id").alias("fingerprint"), F.lit(1).alias("copies")), "fingerprints")
    assert "BroadcastHashJoin" not in plan(simhash.close_pairs(distinct, 4))
