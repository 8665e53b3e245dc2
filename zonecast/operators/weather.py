"""Weather responses to a city-wide 15-minute series, and joins onto cells.

Stamping: reading i of a response with n readings over [start_s, end_s) is
placed at start_s + i*(end_s - start_s)/n seconds ("even" axis, one reading per
hour for a daily response).  The "inclusive" axis spreads the n readings from
start to end inclusive, step (end_s - start_s)/(n - 1), which puts the last
reading on end_s and lets readings drift off the hour.  Stamps are naive UTC
times truncated to whole microseconds, computed in exact integer arithmetic.

Upsampling is a backward as-of match: a grid point takes the latest reading at
or before it.  A reading therefore covers grid points from its own time up to,
not including, the next reading's time: a null value is carried as null, a
missing day is covered by the previous day's last reading, and the last
reading covers only its own bin.

The as-of match runs without collecting readings in one task: readings are
windowed per calendar day to find the next reading within the day, and the
next day's first reading comes from a one-row-per-day summary.  Each reading
then expands to the grid points it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.time import (
    BIN_INTERVAL,
    ceil_to_bin,
    floor_to_bin,
    micros_to_ntz,
)

AXES = ("even", "inclusive")

PROBLEMS = ("bad_period", "empty", "length_mismatch")


def _whole(value: Column, by: Column) -> Column:
    """Division of whole numbers without a detour through doubles."""
    return F.call_function("div", value, by)


def payload_problem(payloads: DataFrame) -> Column:
    """Why a response cannot be unpacked, or null when it can.

    The first that applies: 'bad_period' when end_s <= start_s, 'empty' when
    both arrays are empty, 'length_mismatch' when their lengths differ.
    """
    t, p = F.size("temperature_2m"), F.size("precipitation")
    return (
        F.when(F.col("end_s") <= F.col("start_s"), F.lit("bad_period"))
        .when((t == 0) & (p == 0), F.lit("empty"))
        .when(t != p, F.lit("length_mismatch"))
    )


def quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that cannot be unpacked, repeats included, with the reason."""
    return payloads.select(
        "start_s", "end_s",
        F.size("temperature_2m").alias("temp_len"),
        F.size("precipitation").alias("precip_len"),
        payload_problem(payloads).alias("reason"),
    ).where(F.col("reason").isNotNull())


def accepted(payloads: DataFrame) -> DataFrame:
    """Distinct responses that can be unpacked; identical repeats count once."""
    return payloads.where(payload_problem(payloads).isNull()).dropDuplicates()


def time_axis(payloads: DataFrame) -> DataFrame:
    """Per distinct accepted response: n, the step in microseconds, first and last stamp."""
    n = F.size("temperature_2m")
    step_us = _whole((F.col("end_s") - F.col("start_s")) * F.lit(1_000_000), n)
    first = micros_to_ntz(F.col("start_s") * F.lit(1_000_000))
    df = accepted(payloads).select("start_s", "end_s", n.alias("n"), step_us.alias("step_us"))
    df = df.dropDuplicates(["start_s", "end_s", "n"])
    return df.select(
        "start_s", "end_s", "n", "step_us",
        first.alias("first_reading_ts"),
        F.timestamp_add(
            "MICROSECOND", (F.col("n") - 1).cast("bigint") * F.col("step_us"), first
        ).alias("last_reading_ts"),
    )


def readings(payloads: DataFrame, axis: str = "even") -> DataFrame:
    """One row per reading of each distinct accepted response.

    Columns: start_s, position (0-based), reading_ts, temp, precip.
    """
    if axis not in AXES:
        raise ValueError(f"axis must be one of {AXES}, not {axis!r}")
    rows = accepted(payloads).select(
        "start_s", "end_s",
        F.size("temperature_2m").alias("n"),
        F.posexplode(F.arrays_zip("temperature_2m", "precipitation")).alias("position", "r"),
    )
    span_us = (F.col("end_s") - F.col("start_s")) * F.lit(1_000_000)
    pos = F.col("position").cast("bigint")
    if axis == "even":
        offset_us = _whole(pos * span_us, F.col("n"))
    else:
        offset_us = F.when(F.col("n") == 1, F.lit(0)).otherwise(
            _whole(pos * span_us, F.col("n") - 1)
        )
    stamp = micros_to_ntz(F.col("start_s") * F.lit(1_000_000) + offset_us.cast("bigint"))
    return rows.select(
        "start_s",
        F.col("position").cast("int").alias("position"),
        stamp.alias("reading_ts"),
        F.col("r.temperature_2m").alias("temp"),
        F.col("r.precipitation").alias("precip"),
    )


def one_reading_per_stamp(readings_df: DataFrame) -> DataFrame:
    """Keep one reading per stamp: the one from the response with the later start.

    Remaining ties (two different responses with the same start) are broken by
    the values, so the choice is deterministic.
    """
    order = ["start_s"] if "start_s" in readings_df.columns else []
    best = F.max(F.struct(*order, "temp", "precip")).alias("best")
    return readings_df.groupBy("reading_ts").agg(best).select(
        "reading_ts", F.col("best.temp").alias("temp"), F.col("best.precip").alias("precip")
    )


def upsample(readings_df: DataFrame) -> DataFrame:
    """Carry readings forward onto the 15-minute grid (backward as-of match).

    Input: reading_ts, temp, precip and optionally start_s (several readings
    may share a stamp; one is kept per stamp, preferring the later start_s).  Output: one row per grid point from the earliest
    reading floored to the latest reading floored: time_bin, temp, precip.
    """
    r = one_reading_per_stamp(readings_df).withColumn("day", F.col("reading_ts").cast("date"))

    in_day = Window.partitionBy("day").orderBy("reading_ts")
    r = r.withColumns({
        "next_in_day": F.lead("reading_ts").over(in_day),
        "first_in_day": F.row_number().over(in_day) == 1,
    })

    # One row per calendar day with a reading: its first reading, and the
    # first reading of the next and previous such days.
    days = r.groupBy("day").agg(F.min("reading_ts").alias("day_first"))
    by_day = Window.orderBy("day")
    days = days.select(
        "day",
        F.lead("day_first").over(by_day).alias("next_day_first"),
        F.lag("day_first").over(by_day).isNull().alias("is_first_day"),
    )

    r = r.join(days, "day")
    end = F.coalesce("next_in_day", "next_day_first")
    first_grid = ceil_to_bin(F.col("reading_ts"))
    last_grid = F.when(
        end.isNotNull(), floor_to_bin(F.timestamp_add("MICROSECOND", F.lit(-1), end))
    ).otherwise(floor_to_bin(F.col("reading_ts")))
    covered = F.when(
        first_grid <= last_grid,
        F.sequence(first_grid, last_grid, F.expr(f"INTERVAL {BIN_INTERVAL}")),
    ).otherwise(F.array().cast("array<timestamp_ntz>"))

    carried = r.select(F.explode(covered).alias("time_bin"), "temp", "precip")

    # The earliest reading, when off the grid, leaves its own bin without any
    # earlier reading: that grid point gets nulls.
    lead_in = r.where(
        F.col("is_first_day") & F.col("first_in_day")
        & (floor_to_bin(F.col("reading_ts")) < F.col("reading_ts"))
    ).select(
        floor_to_bin(F.col("reading_ts")).alias("time_bin"),
        F.lit(None).cast("double").alias("temp"),
        F.lit(None).cast("double").alias("precip"),
    )
    return carried.unionByName(lead_in)


def weather_series(payloads: DataFrame, axis: str = "even") -> DataFrame:
    """Saved responses to the 15-minute city-wide series: time_bin, temp, precip."""
    return upsample(readings(payloads, axis))


def to_local_time(series: DataFrame, time_zone: str) -> DataFrame:
    """Move a UTC series to the wall time of ``time_zone``.

    In the autumn repeated hour two UTC bins map to one local bin; the one
    from the earlier UTC time is kept.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), F.col("time_bin"))
    earliest = F.min(F.struct(F.col("time_bin").alias("utc"), "temp", "precip")).alias("e")
    return (
        series.select(local.alias("local_bin"), "time_bin", "temp", "precip")
        .groupBy("local_bin").agg(earliest)
        .select(F.col("local_bin").alias("time_bin"), F.col("e.temp").alias("temp"),
                F.col("e.precip").alias("precip"))
    )


def join_weather(rows: DataFrame, series: DataFrame) -> DataFrame:
    """Attach each bin's city-wide reading to every row of ``rows`` (left join).

    The series has one row per 15-minute bin of the weather span, so its size
    is set by the span, not by the trips.  Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return rows.join(series.select("time_bin", "temp", "precip"), "time_bin", "left")
