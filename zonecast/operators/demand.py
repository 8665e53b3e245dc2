"""How busy zones and drivers are: cars under way, unusual demand, and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.time import add_bins, ceil_to_bin, epoch_ntz, minutes_between
from zonecast.settings import BIN_MINUTES

# Bins in the past hour and in a week, and the weeks that "usual" looks back on.
HOUR_BINS = 60 // BIN_MINUTES
WEEK_BINS = 7 * 24 * HOUR_BINS
WEEKS = 4


def under_way(trips: DataFrame) -> DataFrame:
    """Cars with a rider at the start of each bin, by the zone they left and the one they go to.

    A trip adds one car at the first bin start it spans and takes it away at the
    first one after it, so a trip of many days brings two changes, not a
    row per bin.  Running sums of a zone's changes give its counts, and only
    these are spread over the bins for which they hold.
    """
    spans = trips.where("pickup_ts < dropoff_ts").select(
        ceil_to_bin(F.col("pickup_ts")).alias("begin"), ceil_to_bin(F.col("dropoff_ts")).alias("end"), "pickup_zone", "dropoff_zone"
    ).where("begin < end")
    one, none = F.lit(1), F.lit(0)
    changes = spans.select(F.inline(F.array(*(
        F.struct(F.col(at).alias("time_bin"), F.col(zone).alias("zone"), here.alias("from_here"), there.alias("to_here"))
        for at, change in (("begin", one), ("end", -one))
        for zone, here, there in (("pickup_zone", change, none), ("dropoff_zone", none, change))
    )))).where("zone IS NOT NULL").groupBy("zone", "time_bin").agg(F.sum("from_here").alias("from_here"), F.sum("to_here").alias("to_here"))
    order = Window.partitionBy("zone").orderBy("time_bin")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    counts = changes.select(
        "zone", "time_bin", F.lead("time_bin").over(order).alias("until"), *(F.sum(c).over(so_far).alias(c) for c in ("from_here", "to_here"))
    ).where("from_here > 0 OR to_here > 0")
    bins = F.sequence("time_bin", add_bins(F.col("until"), -1), F.expr(f"INTERVAL {BIN_MINUTES} MINUTES"))
    return counts.select(F.explode(bins).alias("time_bin"), "zone", "from_here", "to_here")


def against_usual(cells: DataFrame) -> DataFrame:
    """Each cell's requests in the past hour, and their mean at the same time in earlier weeks.

    Sums are taken over spans of time, so bins without a cell count as 0.  An earlier week
    counts if any zone has a cell on that day; else the day lies outside the data.
    """
    order = Window.partitionBy("zone").orderBy("bin")

    def hour_before(weeks: int):
        back = -weeks * WEEK_BINS
        return F.coalesce(F.sum("demand").over(order.rangeBetween(back - HOUR_BINS + 1, back)), F.lit(0))

    numbered = cells.select("time_bin", "zone", "demand", (minutes_between(epoch_ntz(), F.col("time_bin")) / BIN_MINUTES).cast("long").alias("bin"))
    sums = numbered.select("time_bin", "zone", *(hour_before(w).alias(f"hour_{w}") for w in range(WEEKS + 1)))
    # One row per day of the data, so its size is set by the calendar.
    days = cells.select(F.col("time_bin").cast("date").alias("day")).distinct()
    known = days.select(F.explode(F.array(*(F.struct(F.date_add("day", 7 * w).alias("later"), F.lit(w).alias("week")) for w in range(1, WEEKS + 1)))).alias("k"))
    known = known.groupBy("k.later").agg(*(F.max(F.when(F.col("k.week") == w, 1)).alias(f"known_{w}") for w in range(1, WEEKS + 1)))
    found = sums.join(known, sums["time_bin"].cast("date") == known["later"], "left")
    weeks = sum((F.coalesce(f"known_{w}", F.lit(0)) for w in range(1, WEEKS + 1)), F.lit(0))
    total = sum((F.when(F.col(f"known_{w}").isNotNull(), F.col(f"hour_{w}")).otherwise(0) for w in range(1, WEEKS + 1)), F.lit(0))
    rows = found.select("time_bin", "zone", F.col("hour_0").alias("past_hour"), weeks.cast("int").alias("weeks"), total.alias("total"))
    usual = F.when(F.col("weeks") > 0, F.col("total") / F.col("weeks"))
    return rows.withColumn("usual", usual).select(
        "time_bin", "zone", "past_hour", "weeks", "usual", F.when(F.col("usual") != 0, F.col("past_hour") / F.col("usual")).alias("ratio")
    )


def totals(trips: DataFrame) -> DataFrame:
    """Requests by pickup zone, weekday (1 is Monday) and hour, with all subtotals.

    ``by_zone``, ``by_weekday`` and ``by_hour`` tell a subtotal's null from an unknown value.  Trips are
    counted once per combination; the subtotals are made from these counts.
    """
    keys = ["zone", "weekday", "hour"]
    counts = trips.select(
        F.col("pickup_zone").alias("zone"), (F.weekday("pickup_ts") + 1).alias("weekday"), F.hour("pickup_ts").alias("hour")
    ).groupBy(*keys).agg(F.count("*").alias("n"))
    cube = counts.cube(*keys).agg(*((F.grouping(k) == 0).alias(f"by_{k}") for k in keys), F.sum("n").alias("requests"))
    return cube.where("requests > 0").select(*(f"by_{k}" for k in keys), *keys, "requests")
