"""Finds rides that were reported more than once, a few seconds apart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.time import as_utc_instant, micros_to_ntz
from zonecast.operators.components import components
from zonecast.storage import written

RIDE = ("license", "pickup_zone", "dropoff_zone", "trip_miles")

# Records are compared within an hour; those near its end take part in the next one too.
HOUR = 3_600_000_000


def reported_twice(records: DataFrame, seconds: int = 5) -> DataFrame:
    """Rides with at least two records.

    ``records`` has the ride-hail layout.  Two records match if license, zones and miles are
    equal and both times differ by ``seconds`` at most; matches of matches are the same ride.
    Records without times, zones or miles take no part.

    Records that match one from earlier fall in two sets, those with an earlier and
    those with a later dropoff, and within a set all match each other.  One link
    to each set is enough, so a crowd of records brings two links each, not all pairs.
    """
    reach = seconds * 1_000_000
    usable = records.dropna(subset=["pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID", "trip_miles"])
    distinct = usable.select(
        F.col("hvfhs_license_num").alias("license"), F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone"), "trip_miles",
        *(F.unix_micros(as_utc_instant(F.col(f"{end}_datetime"))).alias(end) for end in ("pickup", "dropoff")),
    ).groupBy(*RIDE, "pickup", "dropoff").agg(F.count("*").alias("records"))

    hour, last = F.floor(F.col("pickup") / HOUR), F.floor((F.col("pickup") + reach) / HOUR)
    spread = distinct.withColumn("hour", F.explode(F.sequence(hour, last)))
    around = Window.partitionBy(*RIDE, "hour").orderBy("pickup").rangeBetween(-reach, reach)
    near = F.filter(F.collect_list(F.struct("dropoff", "pickup")).over(around), lambda r: F.abs(r["dropoff"] - F.col("dropoff")) <= reach)

    def side(ok: Callable[[Column], Column]) -> Column:
        """The matches from earlier on one side, the record itself left out."""
        own = F.struct("dropoff", "pickup")
        return F.filter("near", lambda r: (r["pickup"] <= F.col("pickup")) & (r != own) & ok(r["dropoff"]))

    others = F.array_compact(F.array(F.array_max(side(lambda d: d <= F.col("dropoff"))), F.array_min(side(lambda d: d >= F.col("dropoff")))))
    found = spread.withColumn("near", near).where("records > 1 OR size(near) > 1")
    # Few rows, since most rides are reported once.
    found = written(found.select(*RIDE, "pickup", "records", _node("pickup", "dropoff").alias("node"), others.alias("others")), "repeated-records")
    links = found.select("node", *RIDE, F.explode("others").alias("o")).select(F.col("node").alias("a"), _node("o.pickup", "o.dropoff").alias("b"))
    rides = found.dropDuplicates(["node"]).join(components(links), "node", "left")
    times = (micros_to_ntz(time("pickup")).alias(name) for time, name in ((F.min, "first_pickup"), (F.max, "last_pickup")))
    return rides.groupBy(*RIDE, F.coalesce("component", "node").alias("ride")).agg(*times, F.sum("records").alias("records")).select(
        "license", "pickup_zone", "dropoff_zone", "first_pickup", "last_pickup", "records"
    )


def _node(pickup: str, dropoff: str) -> Column:
    return F.md5(F.to_json(F.struct(*RIDE, F.col(pickup).alias("pickup"), F.col(dropoff).alias("dropoff"))).cast("binary"))
