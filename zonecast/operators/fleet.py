"""Reports for running the fleet: travel times, rain, waits, and where to send drivers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.surge import surge_level
from zonecast.functions.time import add_bins, bin_start, hour_of, micros_to_ntz, seconds_between
from zonecast.operators.model import predict
from zonecast.settings import (
    ALERT_DER,
    BASE_FEATURES,
    LABEL,
    MAX_TRAVEL_S,
    RAIN_MM,
    SPARE_DER,
    SURGE_LEVELS,
    UNKNOWN_ZONES,
)

# Cells without any arriving driver; their ratio defaults to 1, which hides the shortage.
NO_SUPPLY = "No Supply"

# Forecast inputs and the model features each one stands for.
INPUTS = {name: (name,) for name in (*BASE_FEATURES, "temp", "precip")} | {"hour": ("hour_sin", "hour_cos")}

# Test rows that are put into one random order together.
SHUFFLED_ROWS = 1_000_000


def travel_times(trips: DataFrame) -> DataFrame:
    """Trips and exact median driving time in whole seconds per pair of zones.

    Trips are first counted per duration, so a busy pair brings one row per
    distinct second to its median, however many trips it has.
    """
    usable = trips.where("dropoff_ts > pickup_ts AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL")
    seconds = seconds_between(F.col("pickup_ts"), F.col("dropoff_ts")).cast("bigint")
    pair = ["from_zone", "to_zone"]
    counts = usable.groupBy(
        F.col("pickup_zone").alias("from_zone"), F.col("dropoff_zone").alias("to_zone"), seconds.alias("seconds")
    ).agg(F.count(F.lit(1)).alias("n"))
    upwards = Window.partitionBy(*pair).orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns({"so_far": F.sum("n").over(upwards), "trips": F.sum("n").over(Window.partitionBy(*pair))})
    # The first duration that reaches the middle trip, the lower one of two.
    return ranked.where(F.col("so_far") * 2 >= F.col("trips")).groupBy(*pair).agg(
        F.first("trips").alias("trips"), F.min("seconds").alias("median_s")
    )


def outcomes_by_level(records: DataFrame, cells: DataFrame) -> DataFrame:
    """Waits, fares and driver pay of ride-hail trips at each surge level of their cell.

    ``records`` has the ride-hail layout.  They are summed per cell before the
    join, so a busy cell sends one row.  All levels appear, and so does
    ``No Supply`` for cells without an arriving driver.
    """
    wait = F.when(
        F.col("request_datetime") <= F.col("pickup_datetime"),
        seconds_between(F.col("request_datetime"), F.col("pickup_datetime")).cast("double"),
    )
    values = {"wait_s": wait, "fare": F.col("base_passenger_fare"), "driver_pay": F.col("driver_pay")}
    values = {name: F.when(~F.isnan(value), value) for name, value in values.items()}
    sums = records.where(F.col("PULocationID").isNotNull()).select(
        bin_start("pickup_datetime").alias("time_bin"), F.col("PULocationID").alias("zone"),
        *(value.alias(name) for name, value in values.items()),
    ).groupBy("time_bin", "zone").agg(
        F.count(F.lit(1)).alias("trips"),
        *(F.sum(name).alias(name) for name in values), *(F.count(name).alias(f"{name}_n") for name in values),
    )
    level = F.when(F.col("supply") == 0, NO_SUPPLY).otherwise(surge_level(F.col("der")))
    by_level = sums.join(cells.select("time_bin", "zone", level.alias("surge_level")), ["time_bin", "zone"]).groupBy("surge_level").agg(
        F.sum("trips").alias("trips"),
        *(F.try_divide(F.sum(name), F.sum(f"{name}_n")).alias(f"mean_{name}") for name in values),
    )
    levels = cells.sparkSession.createDataFrame([(name,) for name in (*SURGE_LEVELS, NO_SUPPLY)], "surge_level STRING")
    return levels.join(by_level, "surge_level", "left").select(
        "surge_level", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), *(f"mean_{name}" for name in values)
    )


def rain_effect(cells: DataFrame, weather: DataFrame) -> DataFrame:
    """Requests per bin and share of short cells by hour of day, with and without rain.

    ``weather`` has one row per bin, in the same clock as the cells.
    """
    bins = cells.groupBy("time_bin").agg(
        F.sum("demand").alias("demand"), F.count(F.lit(1)).alias("cells"), F.count_if(F.col("der") >= ALERT_DER).alias("short")
    )
    known = weather.where(F.col("precip").isNotNull() & ~F.isnan("precip")).select("time_bin", "precip")
    return bins.join(known, "time_bin").groupBy(
        hour_of(F.col("time_bin")).alias("hour"), (F.col("precip") > RAIN_MM).alias("raining")
    ).agg(
        F.count(F.lit(1)).alias("bins"),
        (F.sum("demand") / F.count(F.lit(1))).alias("requests_per_bin"),
        (F.sum("short") / F.sum("cells")).alias("short_share"),
    )


def incomplete_weather_days(
    readings: DataFrame, rejected: DataFrame, cells: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Days from ``first_day`` to ``last_day`` with readings in fewer than 24 clock hours.

    ``rejected`` are the responses that couldn't be unpacked; ``cells`` counts
    the cells that get an old reading carried forward on such a day.
    """
    days = cells.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day")
    )
    hours = readings.groupBy(F.col("reading_ts").cast("date").alias("day")).agg(F.countDistinct(F.hour("reading_ts")).alias("hours"))
    start = micros_to_ntz(F.col("start_s") * F.lit(1_000_000))
    held_back = rejected.groupBy(start.cast("date").alias("day")).agg(F.count(F.lit(1)).alias("rejected"))
    counts = cells.groupBy(F.col("time_bin").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("cells"))
    found = days.join(hours, "day", "left").join(held_back, "day", "left").join(counts, "day", "left")
    return found.select(
        "day", F.coalesce("hours", F.lit(0)).cast("int").alias("hours"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"), F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
    ).where("hours < 24")


def error_by_zone(scored: DataFrame) -> DataFrame:
    """Mean error of the model and of the baseline score per zone."""
    def error(forecast: str):
        return F.avg(F.abs(F.col(LABEL) - F.col(forecast)))

    errors = scored.groupBy("zone").agg(
        F.count(F.lit(1)).alias("test_rows"), error("prediction").alias("model_mae"), error("score").alias("baseline_mae")
    )
    return errors.withColumn("model_worse", F.col("model_mae") > F.col("baseline_mae"))


def episode_hits(episodes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """How many surge episodes were forecast one bin ahead, by least length in bins.

    ``episodes`` has ``zone``, ``start_bin`` and ``cells``.  An episode without a
    forecast is a miss.
    """
    ahead = forecasts.select("zone", add_bins(F.col("time_bin"), 1).alias("start_bin"), "prediction")
    by_length = episodes.join(ahead, ["zone", "start_bin"], "left").groupBy(F.col("cells").alias("min_bins")).agg(
        F.count(F.lit(1)).alias("episodes"), F.count("prediction").alias("with_forecast"),
        F.count_if(F.col("prediction") >= ALERT_DER).alias("flagged"),
    )
    # One row per length that occurs, so a single task can add them up.
    longer = Window.orderBy(F.desc("min_bins")).rowsBetween(Window.unboundedPreceding, 0)
    totals = by_length.select("min_bins", *(F.sum(c).over(longer).alias(c) for c in ("episodes", "with_forecast", "flagged")))
    return totals.withColumn("hit_share", F.col("flagged") / F.col("episodes"))


def nearest_spare_zone(forecasts: DataFrame, cells: DataFrame, travel: DataFrame) -> DataFrame:
    """For every forecast shortage, the nearest zone that has drivers to spare in that bin.

    ``travel`` is the result of ``travel_times``.  Of equally near zones the
    smaller id is named; without any, ``from_zone`` and ``travel_s`` are null.
    """
    short = forecasts.where((F.col("prediction") >= ALERT_DER) & ~F.col("zone").isin(*UNKNOWN_ZONES))
    near = travel.where((F.col("median_s") <= MAX_TRAVEL_S) & (F.col("from_zone") != F.col("to_zone")) & ~F.col("from_zone").isin(*UNKNOWN_ZONES))
    spare = cells.where(F.col("der") < SPARE_DER).select("time_bin", F.col("zone").alias("from_zone"), F.lit(True).alias("spare"))
    tried = short.select("zone", "time_bin", "prediction").join(
        near.select(F.col("to_zone").alias("zone"), "from_zone", "median_s"), "zone", "left"
    ).join(spare, ["time_bin", "from_zone"], "left")
    nearest = F.min(F.when(F.col("spare"), F.struct(F.col("median_s").alias("travel_s"), "from_zone")))
    return tried.groupBy("zone", "time_bin", "prediction").agg(nearest.alias("nearest")).select(
        "zone", "time_bin", "prediction", "nearest.from_zone", "nearest.travel_s"
    )


def input_importance(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rise in the model's error when one input's values are dealt out anew.

    ``rows`` are complete model input rows.  In an order drawn by hashing, every
    row takes the input of the next one and the last that of the first, so each
    value is used as often as before and repeated runs agree.
    """
    features = [feature for group in INPUTS.values() for feature in group]
    groups = rows.count() // SHUFFLED_ROWS + 1
    group = F.pmod(F.xxhash64("zone", "time_bin"), F.lit(groups))
    order = Window.partitionBy(group).orderBy(F.xxhash64("time_bin", "zone"), "zone", "time_bin")
    values = F.struct(*features)
    first = F.first(values).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    based = predict(model, rows).withColumn("error", F.abs(F.col(LABEL) - F.col("prediction")))
    dealt = based.select(LABEL, "error", values.alias("own"), F.coalesce(F.lead(values).over(order), first).alias("other"))
    variants = F.array(*(
        F.struct(F.lit(name).alias("input"), *(F.col("other" if f in group else "own")[f].alias(f) for f in features))
        for name, group in INPUTS.items()
    ))
    scrambled = predict(model, dealt.select(LABEL, "error", F.inline(variants)))
    rise = F.abs(F.col(LABEL) - F.col("prediction")) - F.col("error")
    means = scrambled.agg(F.avg("error").alias("mae"), *(F.avg(F.when(F.col("input") == name, rise)).alias(name) for name in INPUTS))
    return means.select("mae", F.inline(F.array(*(F.struct(F.lit(name).alias("input"), F.col(name).alias("error_rise")) for name in INPUTS)))).select(
        "input", "mae", (F.col("mae") + F.col("error_rise")).alias("scrambled_mae"), "error_rise"
    )
