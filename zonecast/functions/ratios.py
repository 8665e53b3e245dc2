"""Cell ratios: supply elasticity and demand excess ratio (DER)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.settings import DER_WHEN_NO_SUPPLY, ELASTICITY_WHEN_NO_DEMAND


def supply_elasticity(
    supply: Column, demand: Column, when_no_demand: float = ELASTICITY_WHEN_NO_DEMAND
) -> Column:
    """Arriving drivers per request; ``when_no_demand`` for a cell without requests."""
    return F.coalesce(F.try_divide(supply.cast("double"), demand), F.lit(float(when_no_demand)))


def demand_excess_ratio(
    demand: Column, supply: Column, when_no_supply: float = DER_WHEN_NO_SUPPLY
) -> Column:
    """Requests per arriving driver; ``when_no_supply`` for a cell without drivers.

    With the default fallback of 1.0, a cell with requests but no arriving
    driver reads as balanced, however high its demand.
    """
    return F.coalesce(F.try_divide(demand.cast("double"), supply), F.lit(float(when_no_supply)))
