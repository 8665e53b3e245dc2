"""Builds small trip files for tests."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime


def ts(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


YELLOW_DDL = (
    "tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ, "
    "PULocationID INT, DOLocationID INT"
)
FHVHV_DDL = (
    "pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, "
    "PULocationID BIGINT, DOLocationID BIGINT"
)


def write_trips(spark, folder: str, family: str, rows: list[tuple], name: str | None = None) -> str:
    """Write trips (pickup text, dropoff text, from zone, to zone) as one Parquet file.

    Yellow files store zones as 32-bit integers and ride-hail files as 64-bit,
    as the real files do.
    """
    ddl = YELLOW_DDL if family == "yellow" else FHVHV_DDL
    data = [(ts(p), ts(d), a, b) for p, d, a, b in rows]
    df = spark.createDataFrame(data, ddl).coalesce(1)
    stem = name or f"{family}_tripdata_part"
    tmp = tempfile.mkdtemp(dir=folder, prefix=".build-")
    df.write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{stem}.parquet")
    os.replace(os.path.join(tmp, part), target)
    return target


# The twelve golden trips: (family, pickup, dropoff, from zone, to zone).
# Times from 23:00 are on 2025-02-14, times from 00:00 on 2025-02-15.
GOLDEN_TRIPS = [
    ("yellow", "2025-02-14 23:00:00", "2025-02-14 23:20:00", 1, 2),
    ("yellow", "2025-02-14 23:14:59", "2025-02-14 23:25:00", 1, 2),
    ("fhvhv", "2025-02-14 23:05:00", "2025-02-14 23:12:00", 2, 1),
    ("fhvhv", "2025-02-14 23:15:00", "2025-02-14 23:40:00", 1, 2),
    ("fhvhv", "2025-02-14 23:15:00", "2025-02-14 23:40:00", 1, 2),
    ("yellow", "2025-02-14 23:20:00", "2025-02-14 23:31:00", 1, 3),
    ("yellow", "2025-02-14 23:45:00", "2025-02-15 00:05:00", 1, 1),
    ("fhvhv", "2025-02-14 23:50:00", "2025-02-14 23:58:00", None, 1),
    ("fhvhv", "2025-02-15 00:00:00", "2025-02-15 00:10:00", 1, 2),
    ("yellow", "2025-02-15 00:07:00", "2025-02-15 00:21:00", 1, 1),
    ("yellow", "2025-02-15 00:16:00", "2025-02-15 00:29:00", 2, 1),
    ("fhvhv", None, "2025-02-15 00:30:00", 1, 1),
]
