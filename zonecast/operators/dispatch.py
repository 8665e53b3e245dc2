"""Sends spare drivers to zones that will run short, each driver once."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.settings import ALERT_DER, MAX_TRAVEL_S, SPARE_DER, UNKNOWN_ZONES

ASSIGNED = "zone BIGINT, time_bin TIMESTAMP_NTZ, prediction DOUBLE, wanted BIGINT, from_zone BIGINT, travel_s BIGINT, drivers BIGINT"


def assign_drivers(forecasts: DataFrame, cells: DataFrame, travel: DataFrame) -> DataFrame:
    """Which zones send how many drivers to each zone that is forecast to run short.

    Zones are served by falling forecast.  Each takes drivers from the nearest zones first, until it
    has what it wants or no driver is left within reach; of equals, the smaller zone comes first.
    A zone that gets none has one row without ``from_zone``.

    What one zone takes is gone for the next, so the offers of a time bin are settled together.
    They are at most one for each pair of zones.
    """
    known = ~F.col("zone").isin(*UNKNOWN_ZONES)
    short = forecasts.where(known & (F.col("prediction") >= ALERT_DER)).select("zone", "time_bin", "prediction")
    here = cells.where(known).select("zone", "time_bin", "demand", "supply", "der")
    needed = F.ceil(F.col("demand") - F.col("demand") / F.col("prediction"))
    short = short.join(here, ["zone", "time_bin"]).select("zone", "time_bin", "prediction", F.greatest(needed, F.lit(1)).cast("bigint").alias("wanted"))
    spare = here.where(F.col("der") < SPARE_DER).join(short, ["zone", "time_bin"], "left_anti").select(
        F.col("zone").alias("from_zone"), "time_bin", (F.col("supply") - F.col("demand")).alias("spare")
    )
    near = travel.where(F.col("median_s") <= MAX_TRAVEL_S).select("from_zone", F.col("to_zone").alias("zone"), F.col("median_s").alias("travel_s"))
    # An offer is a spare zone within reach of a short one in the same bin.
    offers = near.join(spare, "from_zone")
    return short.join(offers, ["zone", "time_bin"], "left").groupBy("time_bin").applyInPandas(settle, ASSIGNED)


def settle(offers: pd.DataFrame) -> pd.DataFrame:
    """One time bin's offers to assignments."""
    left = dict(zip(offers["from_zone"].dropna(), offers["spare"].dropna(), strict=True))
    rows = []
    ordered = offers.sort_values(["prediction", "zone", "travel_s", "from_zone"], ascending=[False, True, True, True])
    for (prediction, zone), near in ordered.groupby(["prediction", "zone"], sort=False):
        first = near.iloc[0]
        missing, sent = int(first["wanted"]), []
        for from_zone, travel_s in near[["from_zone", "travel_s"]].dropna().itertuples(index=False):
            drivers = int(min(missing, left[from_zone]))
            if drivers:
                sent.append((from_zone, travel_s, drivers))
                left[from_zone] -= drivers
                missing -= drivers
        rows += [(zone, first["time_bin"], prediction, first["wanted"], *one) for one in sent or [(None, None, 0)]]
    result = pd.DataFrame(rows, columns=["zone", "time_bin", "prediction", "wanted", "from_zone", "travel_s", "drivers"])
    return result.astype({"from_zone": "Int64", "travel_s": "Int64"})
