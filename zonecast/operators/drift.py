"""Where drivers would gather if they only followed their riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.storage import checkpoint

# Share of drivers who look for a rider elsewhere before each trip.
EMPTY_SHARE = 0.1

# Trips in one Spark job, and the change over them, relative to a zone's share, at which shares are settled.
TRIPS_AT_ONCE = 8
SETTLED = 1e-5


def driver_shares(trips: DataFrame, empty: float = EMPTY_SHARE) -> DataFrame:
    """Each zone's share of requests, and of drivers after very many trips.

    Before a trip the share ``empty`` of the drivers of each zone, and all drivers where no trip
    starts, go to where requests are.  Then drivers spread as the zone's trips do.
    The tables used over and over have a row per zone or pair of zones, however many trips there are.
    """
    pairs = trips.where("pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL").groupBy("pickup_zone", "dropoff_zone").agg(F.count("*").alias("n"))
    started = F.sum("n").over(Window.partitionBy("pickup_zone"))
    moves = checkpoint(pairs.select("pickup_zone", "dropoff_zone", "n", (F.col("n") / started).alias("move")))
    requests = moves.groupBy(F.col("pickup_zone").alias("zone")).agg(F.sum("n").alias("n"))
    everywhere = Window.partitionBy()
    requests = checkpoint(requests.select("zone", (F.col("n") / F.sum("n").over(everywhere)).alias("request_share")))

    def after_trip(shares: DataFrame) -> DataFrame:
        stay = (1 - empty) * F.coalesce("driver_share", F.lit(0.0))
        waiting = requests.join(shares, "zone", "left").withColumn("stay", stay)
        waiting = waiting.select("zone", (F.col("stay") + F.col("request_share") * (1 - F.sum("stay").over(everywhere))).alias("drivers"))
        moved = waiting.join(moves, waiting["zone"] == moves["pickup_zone"])
        return moved.groupBy(F.col("dropoff_zone").alias("zone")).agg(F.sum(F.col("drivers") * F.col("move")).alias("driver_share"))

    shares = requests.withColumnRenamed("request_share", "driver_share")
    change = 1.0
    while change > SETTLED:
        later = shares
        for _ in range(TRIPS_AT_ONCE):
            later = after_trip(later)
        later = checkpoint(later)
        before = shares.withColumnRenamed("driver_share", "before")
        moved = F.abs(F.col("driver_share") / F.coalesce("before", F.lit(0.0)) - 1)
        change = later.join(before, "zone", "left").agg(F.max(F.when(F.col("before") > 0, moved).otherwise(1.0))).first()[0] or 0.0
        shares = later
    return requests.join(shares, "zone", "full").select("zone", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("request_share", "driver_share")))
