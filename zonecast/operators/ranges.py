"""How far to trust a forecast, by the errors of earlier ones."""

from __future__ import annotations

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.settings import LABEL

# Errors are first counted in about this many groups of neighbouring sizes.
ERROR_GROUPS = 1000


def grouped(errors: DataFrame) -> DataFrame:
    """``errors`` with ``size_group``, which rises with ``error`` and splits them about evenly."""
    steps = [i / ERROR_GROUPS for i in range(1, ERROR_GROUPS)]
    edges = sorted(set(errors.approxQuantile("error", steps, 0.5 / ERROR_GROUPS))) or [0.0]
    return Bucketizer(splits=[-inf, *edges, inf], inputCol="error", outputCol="size_group").transform(errors)


def known_per_day(errors: DataFrame, days: DataFrame) -> DataFrame:
    """Errors of each group known when each day began, with those of smaller groups (``so_far``) and of all (``known_errors``).

    One row for each day and group at most, however many errors there are.
    """
    until_now = Window.partitionBy("size_group").orderBy("known_on")
    last_day = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    sums = errors.groupBy("size_group", "known_on").agg(F.sum("n").alias("n")).where(F.col("known_on") <= last_day)
    sums = sums.select(
        "size_group", "known_on", F.sum("n").over(until_now).alias("n"),
        F.coalesce(F.date_sub(F.lead("known_on").over(until_now), 1), last_day).alias("until"),
    )
    daily = sums.select("size_group", "n", F.explode(F.sequence("known_on", "until")).alias("day")).join(days, "day", "left_semi")
    upwards = Window.partitionBy("day").orderBy("size_group").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumns({"so_far": F.sum("n").over(upwards), "known_errors": F.sum("n").over(Window.partitionBy("day"))})


def half_widths(errors: DataFrame, days: DataFrame, percent: int) -> DataFrame:
    """Per day the number of known errors, and the one that ``percent`` of them stay within.

    The group that holds the wanted error is found from counts; only its errors are then put in order.
    """
    place = F.floor((percent * (F.col("known_errors") + 1) + 99) / 100)
    groups = known_per_day(errors, days).withColumn("place", place)
    totals = groups.groupBy("day").agg(F.first("known_errors").alias("known_errors"))
    wanted = groups.where("place > so_far - n AND place <= so_far").select("day", "size_group", (F.col("place") - F.col("so_far") + F.col("n")).alias("place"))
    # One row for each calendar day, so it can be sent to every executor.
    within = errors.join(F.broadcast(wanted), "size_group").where("known_on <= day")
    within = within.groupBy("day", "place", "error").agg(F.sum("n").alias("n"))
    upwards = Window.partitionBy("day").orderBy("error").rowsBetween(Window.unboundedPreceding, 0)
    reached = within.withColumn("so_far", F.sum("n").over(upwards)).where("so_far >= place")
    return totals.join(reached.groupBy("day").agg(F.min("error").alias("half_width")), "day", "left")


def forecast_ranges(forecasts: DataFrame, percent: int = 87) -> DataFrame:
    """Forecasts with a range that ``percent`` of the errors known by then would have stayed within.

    ``forecasts`` has ``zone``, ``time_bin``, ``target_der``, ``prediction`` and ``label_bin``, the bin that the label comes
    from; it is read several times.  All forecasts of a day share one width.  Days on which too few
    errors are known have no range, and their rows stay.
    """
    error = F.abs(F.col(LABEL) - F.col("prediction"))
    known_on = F.date_add(F.to_date("label_bin"), 1)
    errors = forecasts.groupBy(known_on.alias("known_on"), error.alias("error")).agg(F.count(F.lit(1)).alias("n"))
    forecasts = forecasts.withColumn("day", F.to_date("time_bin"))
    widths = half_widths(grouped(errors), forecasts.select("day").distinct(), percent)
    width = F.col("half_width")
    return forecasts.join(widths, "day", "left").select(
        "zone", "time_bin", LABEL, "prediction", F.coalesce("known_errors", F.lit(0)).cast("bigint").alias("known_errors"), "half_width",
        (F.col("prediction") - width).alias("low"), (F.col("prediction") + width).alias("high"), (error <= width).alias("held"),
    )
