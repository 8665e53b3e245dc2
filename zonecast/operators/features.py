"""Per-zone time-series features over the cells.

Each zone's cells are ordered by time_bin and offsets count cells, not
minutes: in a quiet zone the "previous" cell can be hours earlier, and no
empty bins are filled in.  All five features come from one window
specification, so Spark sorts each zone's cells once.

Scale: the window partitions by zone, so one task holds one zone's series.
A zone has at most one cell per 15-minute bin (35,040 per year), however many
trips it carries, so even the busiest zone's series is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonecast.functions.time import minutes_between



def zone_order() -> WindowSpec:
    """Each zone's cells in time order."""
    return Window.partitionBy("zone").orderBy("time_bin")

FEATURE_COLUMNS = (
    "zone", "time_bin", "demand", "supply", "supply_elasticity", "der",
    "target_der", "der_lag_1", "der_lag_2", "demand_velocity", "demand_velocity_lag_1",
)


def time_series_features(cells: DataFrame) -> DataFrame:
    """Cells with their label and lag features, one row per cell.

    target_der is the DER of the zone's next cell; der_lag_1 and der_lag_2 the
    DER one and two cells back; demand_velocity the change in demand from the
    previous cell; demand_velocity_lag_1 the previous cell's velocity.  A
    missing neighbour gives null.
    """
    demand_1 = F.lag("demand", 1).over(zone_order())
    demand_2 = F.lag("demand", 2).over(zone_order())
    return cells.select(
        "zone", "time_bin", "demand", "supply", "supply_elasticity", "der",
        F.lead("der", 1).over(zone_order()).alias("target_der"),
        F.lag("der", 1).over(zone_order()).alias("der_lag_1"),
        F.lag("der", 2).over(zone_order()).alias("der_lag_2"),
        (F.col("demand") - demand_1).alias("demand_velocity"),
        (demand_1 - demand_2).alias("demand_velocity_lag_1"),
    )


def zone_series_position(df: DataFrame) -> DataFrame:
    """Add ``seq``, the 1-based position of each row within its zone by time_bin."""
    return df.withColumn("seq", F.row_number().over(zone_order()).cast("bigint"))


def gap_report(cells: DataFrame, bin_minutes: int = 15) -> DataFrame:
    """Per zone: cells, cells that follow an empty bin, and the largest gap in minutes."""
    prev = F.lag("time_bin", 1).over(zone_order())
    gaps = cells.select(
        "zone",
        minutes_between(prev, F.col("time_bin")).alias("gap"),
    )
    return gaps.groupBy("zone").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("gap") > F.lit(bin_minutes), True)).alias("after_gap"),
        F.max("gap").cast("bigint").alias("max_gap_minutes"),
    )
