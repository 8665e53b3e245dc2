"""Column builders for naive wall-clock time: bins and hour-of-day features.

Trip and weather times are ``TIMESTAMP_NTZ``.  These builders never pass
through the session time zone, so a bin or an hour is the same whatever the
session's zone is, daylight-saving dates included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.settings import BIN_MINUTES

BIN_INTERVAL = f"{BIN_MINUTES} minutes"



def epoch_ntz() -> Column:
    """1970-01-01 00:00 as a naive timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def ntz(text: str) -> Column:
    """A naive timestamp literal, e.g. ``ntz("2025-02-15 00:00:00")``."""
    return F.lit(text).cast("timestamp_ntz")


def bin_start(ts: str) -> Column:
    """Start of the left-closed 15-minute bin of column ``ts``.

    Built on Spark's tumbling ``window``, which compiles to plain arithmetic on
    the stored microseconds.  Rows whose ``ts`` is null are dropped by the
    projection that uses it; use ``floor_to_bin`` where they must stay.
    """
    return F.window(ts, BIN_INTERVAL).start


def floor_to_bin(ts: Column) -> Column:
    """Null-preserving floor of a naive timestamp to its 15-minute bin."""
    minute = F.minute(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
        minute - minute % BIN_MINUTES, F.lit(0),
    )


def add_bins(ts: Column, bins: int | Column) -> Column:
    """``ts`` moved by a whole number of bins."""
    return F.timestamp_add("MINUTE", F.lit(BIN_MINUTES) * bins, ts)


def ceil_to_bin(ts: Column) -> Column:
    """Smallest bin start at or after ``ts``."""
    floor = floor_to_bin(ts)
    return F.when(floor == ts, floor).otherwise(add_bins(floor, 1))


def micros_to_ntz(micros: Column) -> Column:
    """Naive timestamp ``micros`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def hour_of(ts: Column) -> Column:
    """Whole hour 0 to 23 of a naive timestamp; minutes are ignored."""
    return F.hour(ts)


def hour_sin(hour: Column) -> Column:
    """sin(2*pi*hour/24), so 23:00 and 00:00 lie close together."""
    return F.sin(F.lit(2.0) * F.pi() * hour / F.lit(24))


def hour_cos(hour: Column) -> Column:
    """cos(2*pi*hour/24)."""
    return F.cos(F.lit(2.0) * F.pi() * hour / F.lit(24))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` for naive timestamps.

    Subtracting two naive timestamps gives a day-time interval with no time
    zone involved; its day, hour and minute fields give the total.
    """
    gap = end - start
    return (
        F.extract(F.lit("DAY"), gap).cast("bigint") * F.lit(1440)
        + F.extract(F.lit("HOUR"), gap).cast("bigint") * F.lit(60)
        + F.extract(F.lit("MINUTE"), gap).cast("bigint")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` for naive timestamps, fractions kept as a decimal."""
    return minutes_between(start, end) * F.lit(60) + F.extract(F.lit("SECOND"), end - start)


def as_utc_instant(ts: Column) -> Column:
    """The instant (``TIMESTAMP``) whose UTC wall time is the naive ``ts``.

    Streaming watermarks need an instant; reading the wall time as UTC keeps
    every bin and gap independent of the session time zone.
    """
    gap = ts - epoch_ntz()
    whole = (
        (F.extract(F.lit("DAY"), gap).cast("bigint") * F.lit(24)
         + F.extract(F.lit("HOUR"), gap).cast("bigint")) * F.lit(60)
        + F.extract(F.lit("MINUTE"), gap).cast("bigint")
    ) * F.lit(60_000_000)
    micros = whole + (F.extract(F.lit("SECOND"), gap) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_micros(micros)


def utc_instant_to_ntz(instant: Column) -> Column:
    """The naive UTC wall time of an instant (inverse of ``as_utc_instant``)."""
    return micros_to_ntz(F.unix_micros(instant))
