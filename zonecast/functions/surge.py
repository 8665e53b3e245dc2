"""Pricing rules over a score, forecast or DER column.

The five surge levels, the suggested action per level, the five key factor
flags and the fixed baseline score.  They are column expressions, so a whole
table of forecasts or scenarios is labelled in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.settings import (
    BASELINE_WEIGHTS,
    EVENING_RUSH,
    FACTOR_NAMES,
    HIGH_VELOCITY,
    LOW_SUPPLY,
    MORNING_RUSH,
    RAIN_MM,
    SURGE_ACTIONS,
    SURGE_BOUNDS,
    SURGE_LEVELS,
)


def _banded(value: Column, names: tuple[str, ...]) -> Column:
    """The name of the band ``value`` falls in; a bound belongs to the higher band.

    Null or NaN gives null.  (Spark orders NaN above every number, so it is
    tested first rather than left to fall into the top band.)
    """
    expr = F.when(value.isNull() | F.isnan(value), F.lit(None).cast("string"))
    for bound, name in zip(SURGE_BOUNDS, names):
        expr = expr.when(value < F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def surge_level(value: Column) -> Column:
    """'Low Demand' below 0.8, 'Normal' below 1.2, 'Moderate Surge' below 1.5,
    'High Surge' below 2.0, else 'Extreme Surge'."""
    return _banded(value, SURGE_LEVELS)


def surge_action(value: Column) -> Column:
    """Suggested action per surge level, from 'reduce_drivers' to 'maximum_pricing'."""
    return _banded(value, SURGE_ACTIONS)


def heuristic_score(
    der_lag_1: Column, der_lag_2: Column, supply_elasticity: Column, demand_velocity: Column
) -> Column:
    """Fixed baseline forecast of the next DER.

    lag1*0.4 + lag2*0.2 + elasticity*0.3 + (velocity/10)*0.1, evaluated left to
    right in double precision.  Weather, hour and lagged velocity do not enter
    and the score is not clipped.  It is a yardstick, not a model output.
    """
    w1, w2, w3, w4 = BASELINE_WEIGHTS
    return (
        der_lag_1.cast("double") * F.lit(w1)
        + der_lag_2.cast("double") * F.lit(w2)
        + supply_elasticity.cast("double") * F.lit(w3)
        + (demand_velocity.cast("double") / F.lit(10.0)) * F.lit(w4)
    )


def factor_flags(
    precip: Column, hour: Column, demand_velocity: Column, supply_elasticity: Column
) -> dict[str, Column]:
    """The five key factor flags by name: rain, morning and evening rush,
    high demand velocity and low supply.  Bounds are inclusive for the rush
    hours and exclusive for the rest."""
    return {
        "rain": precip > F.lit(RAIN_MM),
        "morning_rush": (hour >= F.lit(MORNING_RUSH[0])) & (hour <= F.lit(MORNING_RUSH[1])),
        "evening_rush": (hour >= F.lit(EVENING_RUSH[0])) & (hour <= F.lit(EVENING_RUSH[1])),
        "high_velocity": demand_velocity > F.lit(HIGH_VELOCITY),
        "low_supply": supply_elasticity < F.lit(LOW_SUPPLY),
    }


def factor_list(flags: dict[str, Column]) -> Column:
    """Names of the true flags, in the fixed factor order; empty when none."""
    return F.filter(
        F.array(*[F.when(flags[name], F.lit(name)) for name in FACTOR_NAMES]),
        lambda x: x.isNotNull(),
    )
