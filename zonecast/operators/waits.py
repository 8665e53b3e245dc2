"""Riders' waits, answered for any period from small daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.time import seconds_between

# Size of a KLL sketch.  At 2048 a percentile's rank is off by less than 0.2% of the
# waits, whatever number of sketches is merged; a zone's day with fewer waits is kept whole.
SKETCH_SIZE = 2048


def daily_waits(records: DataFrame) -> DataFrame:
    """``zone``, ``day``, ``waits`` and their ``sketch`` for each pickup zone and day.

    ``records`` has the ride-hail layout.  A wait runs from request to pickup in whole
    seconds; records without either or with the request after the pickup have none.
    """
    usable = records.where("PULocationID IS NOT NULL AND request_datetime <= pickup_datetime")
    wait = F.floor(seconds_between(F.col("request_datetime"), F.col("pickup_datetime"))).cast("long")
    return usable.select(F.col("PULocationID").alias("zone"), F.col("pickup_datetime").cast("date").alias("day"), wait.alias("wait")).groupBy("zone", "day").agg(
        F.count("*").alias("waits"), F.kll_sketch_agg_bigint("wait", SKETCH_SIZE).alias("sketch")
    )


def wait_percentiles(daily: DataFrame, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Median and 90th percentile wait per zone over the days from first to last, both included."""
    if first_day:
        daily = daily.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day:
        daily = daily.where(F.col("day") <= F.lit(last_day).cast("date"))
    merged = daily.groupBy("zone").agg(F.sum("waits").alias("waits"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(
        "zone", "waits", *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in (("p50_s", 0.5), ("p90_s", 0.9)))
    )
