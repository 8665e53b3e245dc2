"""Trips to cells: demand and supply per zone and 15-minute bin.

A cell is one (time_bin, zone) in which at least one trip started (demand,
counted at the pickup zone) or at least one driver arrived (supply, counted at
the dropoff zone).  By default supply is binned by the trip's *pickup* time;
``supply_time="dropoff"`` bins it by dropoff time instead.

``zone_cells`` is the plan used by the jobs: every trip becomes two
contribution rows, (pickup zone, 1, 0) and (dropoff zone, 0, 1), and one
grouped sum produces both counts.  That is one scan of the trips, a partial
aggregation before the shuffle and no join.  A zone that carries a large
share of all trips is no hot spot, because the grouping key is (bin, zone)
and map-side partial sums collapse each task's rows first.  The separate
``demand_by_zone``, ``supply_by_zone`` and ``join_demand_supply`` steps are
kept for callers that already hold two count tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.ratios import demand_excess_ratio, supply_elasticity
from zonecast.functions.surge import surge_level
from zonecast.functions.time import bin_start
from zonecast.settings import DER_WHEN_NO_SUPPLY, ELASTICITY_WHEN_NO_DEMAND

CELL_KEY = ("time_bin", "zone")


def time_bin_trips(trips: DataFrame) -> DataFrame:
    """Trips with their pickup bin; trips without a pickup time are dropped."""
    return trips.select(
        bin_start("pickup_ts").alias("time_bin"),
        "pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone",
    )


def demand_by_zone(trips: DataFrame) -> DataFrame:
    """Trips per (pickup bin, pickup zone); null pickup time or zone left out."""
    return (
        trips.where(F.col("pickup_zone").isNotNull())
        .select(bin_start("pickup_ts").alias("time_bin"), F.col("pickup_zone").alias("zone"))
        .groupBy(*CELL_KEY)
        .agg(F.count(F.lit(1)).alias("demand"))
    )


def supply_by_zone(trips: DataFrame) -> DataFrame:
    """Trips per (pickup bin, dropoff zone); null pickup time or dropoff zone left out.

    A trip without a pickup zone still counts here.
    """
    return (
        trips.where(F.col("dropoff_zone").isNotNull())
        .select(bin_start("pickup_ts").alias("time_bin"), F.col("dropoff_zone").alias("zone"))
        .groupBy(*CELL_KEY)
        .agg(F.count(F.lit(1)).alias("supply"))
    )


def join_demand_supply(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Full outer match of the two count tables on (time_bin, zone), absent side 0."""
    return (
        demand.join(supply, list(CELL_KEY), "full")
        .select(
            *CELL_KEY,
            F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
            F.coalesce("supply", F.lit(0)).cast("bigint").alias("supply"),
        )
    )


def with_ratios(
    cells: DataFrame,
    when_no_demand: float = ELASTICITY_WHEN_NO_DEMAND,
    when_no_supply: float = DER_WHEN_NO_SUPPLY,
) -> DataFrame:
    """Add ``supply_elasticity`` and ``der`` to a table with demand and supply."""
    return cells.withColumns({
        "supply_elasticity": supply_elasticity(F.col("supply"), F.col("demand"), when_no_demand),
        "der": demand_excess_ratio(F.col("demand"), F.col("supply"), when_no_supply),
    })


def with_surge_level(cells: DataFrame, value: str = "der") -> DataFrame:
    """Add ``surge_level`` from ``value``."""
    return cells.withColumn("surge_level", surge_level(F.col(value)))


def cell_counts(
    trips: DataFrame, supply_time: str = "pickup", by: tuple[str, ...] = ()
) -> DataFrame:
    """Demand and supply per (time_bin, zone) in one scan and one grouped sum.

    ``trips`` has the common trip schema.  ``supply_time`` picks the time that
    bins supply: "pickup" (the default) or "dropoff".  Columns named in ``by``
    are carried along and become extra grouping keys.
    """
    if supply_time not in ("pickup", "dropoff"):
        raise ValueError(f"supply_time must be 'pickup' or 'dropoff', not {supply_time!r}")
    supply_ts = "pickup_ts" if supply_time == "pickup" else "dropoff_ts"
    one, zero = F.lit(1), F.lit(0)
    contributions = trips.select(
        *by,
        F.inline(F.array(
            F.struct(F.col("pickup_ts").alias("ts"), F.col("pickup_zone").alias("zone"),
                     one.alias("d"), zero.alias("s")),
            F.struct(F.col(supply_ts).alias("ts"), F.col("dropoff_zone").alias("zone"),
                     zero.alias("d"), one.alias("s")),
        ))
    ).where(F.col("zone").isNotNull())
    return (
        contributions.select(*by, bin_start("ts").alias("time_bin"), "zone", "d", "s")
        .groupBy(*by, *CELL_KEY)
        .agg(F.sum("d").alias("demand"), F.sum("s").alias("supply"))
    )


def zone_cells(
    trips: DataFrame,
    supply_time: str = "pickup",
    when_no_demand: float = ELASTICITY_WHEN_NO_DEMAND,
    when_no_supply: float = DER_WHEN_NO_SUPPLY,
) -> DataFrame:
    """Cells with counts and both ratios:
    time_bin, zone, demand, supply, supply_elasticity, der."""
    return with_ratios(cell_counts(trips, supply_time), when_no_demand, when_no_supply)
