"""How busy the zones around each zone are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.settings import UNKNOWN_ZONES

NEAR_FEATURES = ("near_demand", "near_supply", "near_der")


def near_zones(travel: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` other zones from which drivers reach each ``zone`` soonest; the smaller id goes first among equals."""
    others = travel.where((F.col("from_zone") != F.col("to_zone")) & ~F.col("from_zone").isin(*UNKNOWN_ZONES))
    soonest = Window.partitionBy("to_zone").orderBy("median_s", "from_zone")
    ranked = others.select(F.col("to_zone").alias("zone"), F.col("from_zone").alias("near_zone"), F.row_number().over(soonest).alias("place"))
    return ranked.where(F.col("place") <= count).drop("place")


def with_near_cells(rows: DataFrame, cells: DataFrame, near: DataFrame) -> DataFrame:
    """``rows`` with requests and arriving drivers of the near zones in the same bin, and their ratio.

    Bins in which no near zone has a cell count as zero requests and drivers; without drivers the ratio is 1.
    """
    around = cells.select(F.col("zone").alias("near_zone"), "time_bin", "demand", "supply").join(near, "near_zone")
    sums = around.groupBy("zone", "time_bin").agg(F.sum("demand").alias("near_demand"), F.sum("supply").alias("near_supply"))
    ratio = F.when(F.col("near_supply") > 0, F.col("near_demand") / F.col("near_supply")).otherwise(1.0)
    return rows.join(sums, ["zone", "time_bin"], "left").fillna(0, ["near_demand", "near_supply"]).withColumn("near_der", ratio)
