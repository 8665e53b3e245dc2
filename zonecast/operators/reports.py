"""Validation and distribution reports over trips and cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.surge import surge_level
from zonecast.functions.time import add_bins, hour_of, ntz
from zonecast.operators.features import zone_order
from zonecast.settings import DEFAULT_SPAN, SURGE_LEVELS, UNKNOWN_ZONES

QUALITY_COLUMNS = (
    "family", "rows", "repeated_rows", "null_pickup_ts", "null_pickup_zone",
    "null_dropoff_zone", "unknown_zone", "reversed", "outside_span",
)


def trip_quality(
    raw: DataFrame,
    family: str,
    pickup_col: str,
    dropoff_col: str,
    span: tuple[str, str] = DEFAULT_SPAN,
) -> DataFrame:
    """One row of record counts for one family: repeats, missing keys, unknown
    zones, reversed times and pickups outside ``span`` = [start, end).

    ``raw`` holds every column of the family's records.  Records are grouped
    on all columns once; the other counts are weighted sums over the groups,
    so the whole report is one shuffle.  Map-side partial counts collapse
    copies before the shuffle, so a record repeated many times is no hot
    spot.  Nothing is removed.
    """
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    pickup, dropoff = F.col(pickup_col), F.col(dropoff_col)
    pz, dz = F.col("PULocationID"), F.col("DOLocationID")
    start, end = ntz(span[0]), ntz(span[1])

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, n).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    rows = F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return grouped.agg(
        rows.alias("rows"),
        (rows - F.count(F.lit(1))).alias("repeated_rows"),
        weighted(pickup.isNull()).alias("null_pickup_ts"),
        weighted(pz.isNull()).alias("null_pickup_zone"),
        weighted(dz.isNull()).alias("null_dropoff_zone"),
        weighted(pz.isin(*UNKNOWN_ZONES) | dz.isin(*UNKNOWN_ZONES)).alias("unknown_zone"),
        weighted(pickup.isNotNull() & dropoff.isNotNull() & (dropoff < pickup)).alias("reversed"),
        weighted(pickup.isNotNull() & ((pickup < start) | (pickup >= end))).alias("outside_span"),
    ).select(F.lit(family).alias("family"), *QUALITY_COLUMNS[1:])


def level_counts(cells: DataFrame, value: str = "der") -> DataFrame:
    """Cells per surge level of ``value``, all five levels present, with shares."""
    spark = cells.sparkSession
    levels = spark.createDataFrame(
        [(i, name) for i, name in enumerate(SURGE_LEVELS)], "ord INT, surge_level STRING"
    )
    counts = cells.groupBy(surge_level(F.col(value)).alias("surge_level")).agg(
        F.count(F.lit(1)).alias("cells")
    )
    joined = levels.join(counts, "surge_level", "left").select(
        "ord", "surge_level", F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells")
    )
    # The result has exactly five rows, so the total is a window over them.
    total = F.sum("cells").over(Window.partitionBy())
    return joined.select(
        "surge_level", "cells",
        F.coalesce(F.try_divide(F.col("cells").cast("double"), total), F.lit(0.0)).alias("share"),
    )


def reconcile_by_date(trips: DataFrame, cells: DataFrame) -> DataFrame:
    """Per pickup date: trips, usable pickups and dropoffs, and the cells' sums."""
    by_trips = (
        trips.where(F.col("pickup_ts").isNotNull())
        .groupBy(F.col("pickup_ts").cast("date").alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count("pickup_zone").alias("pickup_usable"),
            F.count("dropoff_zone").alias("dropoff_usable"),
        )
    )
    by_cells = cells.groupBy(F.col("time_bin").cast("date").alias("pickup_date")).agg(
        F.sum("demand").alias("demand"), F.sum("supply").alias("supply")
    )
    joined = by_trips.join(by_cells, "pickup_date", "full")
    zero = F.lit(0)
    cols = {
        "trips": F.coalesce("trips", zero), "pickup_usable": F.coalesce("pickup_usable", zero),
        "dropoff_usable": F.coalesce("dropoff_usable", zero),
        "demand": F.coalesce("demand", zero), "supply": F.coalesce("supply", zero),
    }
    out = joined.select("pickup_date", *[c.cast("bigint").alias(k) for k, c in cols.items()])
    return out.withColumn(
        "ok", (F.col("demand") == F.col("pickup_usable")) & (F.col("supply") == F.col("dropoff_usable"))
    )


def hot_zones(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup zones carrying at least ``min_share`` of all requests.

    The zone key space is small, so counts are exact: a grouped count with
    map-side partial sums, whose shuffle carries one row per zone per task.
    """
    usable = trips.where(F.col("pickup_ts").isNotNull() & F.col("pickup_zone").isNotNull())
    per_zone = usable.groupBy(F.col("pickup_zone").alias("zone")).agg(
        F.count(F.lit(1)).alias("estimated_trips")
    )
    total = F.sum("estimated_trips").over(Window.partitionBy())
    shares = per_zone.select(
        "zone", "estimated_trips",
        (F.col("estimated_trips").cast("double") / total).alias("share"),
    )
    return shares.where(F.col("share") >= F.lit(min_share))


def der_percentiles(cells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per zone: cell count and approximate median and 90th percentile of der.

    ``percentile_approx`` keeps a fixed-size quantile summary per zone and per
    task and merges them, so no zone's values are gathered in one place; its
    rank error is at most cells/accuracy.
    """
    return cells.groupBy("zone").agg(
        F.count(F.lit(1)).alias("cells"),
        F.percentile_approx("der", [0.5, 0.9], accuracy).alias("p"),
    ).select("zone", "cells", F.col("p")[0].alias("der_p50"), F.col("p")[1].alias("der_p90"))


def zone_hour_profile(cells: DataFrame, surge_from: float = 1.2) -> DataFrame:
    """Per zone and hour of day: cells, mean DER and the share of cells at or
    above ``surge_from`` (Moderate Surge and up), to show when each zone is
    usually short of drivers.  One grouped pass with partial aggregation."""
    return cells.groupBy("zone", hour_of(F.col("time_bin")).alias("hour")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("der").alias("mean_der"),
        (F.count(F.when(F.col("der") >= F.lit(surge_from), True)) / F.count(F.lit(1))).alias(
            "surge_share"
        ),
    )


def surge_episodes(cells: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Runs of back-to-back surge bins per zone.

    A surge cell (DER at or above ``threshold``) continues an episode when the
    zone's previous cell is a surge cell exactly one bin earlier; otherwise it
    starts one.  Episodes are numbered with a running sum over each zone's
    series (one window, partitioned by zone) and then aggregated.
    """
    order = zone_order()
    is_surge = F.col("der") >= F.lit(threshold)
    marked = cells.select(
        "zone", "time_bin", "der", is_surge.alias("surge"),
        F.lag(is_surge).over(order).alias("prev_surge"),
        F.lag("time_bin").over(order).alias("prev_bin"),
    ).where(F.col("surge"))
    continues = F.coalesce(F.col("prev_surge"), F.lit(False)) & (
        F.col("prev_bin") == add_bins(F.col("time_bin"), -1)
    )
    numbered = marked.withColumn(
        "episode",
        F.sum(F.when(continues, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return numbered.groupBy("zone", "episode").agg(
        F.min("time_bin").alias("start_bin"),
        F.max("time_bin").alias("end_bin"),
        F.count(F.lit(1)).alias("cells"),
        F.max("der").alias("peak_der"),
    ).select("zone", "start_bin", "end_bin", "cells", "peak_der")
