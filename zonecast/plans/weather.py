"""Weather jobs and the model input table, as functions of (spark, data_dir).

``data_dir`` holds the saved weather responses beside the trip files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.time import hour_cos, hour_of, hour_sin
from zonecast.operators import weather as wx
from zonecast.plans.cells import trip_job_dir
from zonecast.plans.features import labelled_sql, read_splits
from zonecast.settings import CITY_TIME_ZONE, DEFAULT_CUTOFF, LABEL, MODEL_FEATURES
from zonecast.sources.weather import json_documents, scan_payloads
from zonecast.storage import checkpoint, job_dir


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_payloads(spark, data_dir)


def scan_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading of each distinct acceptable response, with its stamp."""
    return wx.readings(_payloads(spark, data_dir))


def weather_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted response: reading count, step, first and last stamp."""
    return wx.time_axis(_payloads(spark, data_dir))


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses held back because they cannot be unpacked, with the reason, unreadable documents included."""
    unread = json_documents(spark, data_dir).where("NOT readable").select(
        "start_s", "end_s", F.size("temperature_2m").alias("temp_len"), F.size("precipitation").alias("precip_len"), F.lit("unreadable").alias("reason")
    )
    return wx.quarantine(_payloads(spark, data_dir)).unionByName(unread)


def weather_archive_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the weather archive of ``data_dir``.  Every weather job can read it in place of ``data_dir``."""
    return job_dir(spark, "weather_archive", trip_job_dir(spark, data_dir))


def weather_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every distinct response that can be unpacked in one table.

    Running it again adds only responses that aren't there yet.  Rejected responses and
    unreadable documents stay out; ``weather_quarantine`` lists them.
    """
    folder = weather_archive_dir(spark, data_dir)
    new = checkpoint(wx.accepted(_payloads(spark, data_dir)).subtract(_payloads(spark, folder)))
    if not new.isEmpty():
        new.write.mode("append").parquet(f"{folder}/weather_payloads.parquet")
    return _payloads(spark, folder)


def upsample_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings carried forward onto the 15-minute grid."""
    return wx.upsample(wx.readings(_payloads(spark, data_dir)).select("reading_ts", "start_s", "temp", "precip"))


def weather_to_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole weather job: saved responses to the city-wide 15-minute series."""
    return wx.weather_series(_payloads(spark, data_dir))


def weather_inclusive_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute series with readings spread from start to end inclusive."""
    return wx.weather_series(_payloads(spark, data_dir), axis="inclusive")


def weather_local_time(
    spark: SparkSession, data_dir: str, time_zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """The 15-minute series moved from UTC to the city's local wall time."""
    return wx.to_local_time(wx.weather_series(_payloads(spark, data_dir)), time_zone)


def _labelled(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    return read_splits(spark, data_dir, cutoff)


def with_weather(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, time_zone: str | None = None
) -> DataFrame:
    """Labelled rows with their bin's weather and hour features.

    Weather is matched by its UTC time, or by local time if a ``time_zone`` is given.
    """
    series = weather_local_time(spark, data_dir, time_zone) if time_zone else weather_to_quarter_hours(spark, data_dir)
    rows = wx.join_weather(_labelled(spark, data_dir, cutoff), series)
    hour = hour_of(F.col("time_bin"))
    return rows.withColumns({
        "hour": hour, "hour_sin": hour_sin(hour), "hour_cos": hour_cos(hour),
    })


def join_weather(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every labelled row with the city-wide weather of its bin."""
    return with_weather(spark, data_dir, cutoff).select("split", "zone", "time_bin", "temp", "precip")


def cyclical_hour(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Hour of day of each labelled row's bin, with its sine and cosine."""
    hour = hour_of(F.col("time_bin"))
    return _labelled(spark, data_dir, cutoff).select(
        "zone", "time_bin", hour.alias("hour"),
        hour_sin(hour).alias("hour_sin"), hour_cos(hour).alias("hour_cos"),
    )


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with all nine model features and the label present (null or NaN
    drops a row; infinite values stay)."""
    return df.dropna(subset=list(MODEL_FEATURES) + [LABEL])


def drop_incomplete(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Keys of the labelled rows that have every model feature and the label."""
    return complete_rows(with_weather(spark, data_dir, cutoff)).select("split", "zone", "time_bin")


MODEL_INPUT_COLUMNS = ("split", "zone", "time_bin") + MODEL_FEATURES + ("hour", LABEL)


def model_input_table(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Complete model input rows: nine features in model order, hour and label."""
    return complete_rows(with_weather(spark, data_dir, cutoff)).select(*MODEL_INPUT_COLUMNS)


def model_matrix(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Ordered feature list and label per model input row."""
    rows = model_input_table(spark, data_dir, cutoff)
    return rows.select(
        "split", "zone", "time_bin",
        F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"),
        F.col(LABEL).alias("label"),
    )


def incomplete_rows_report(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Per split: labelled rows, rows missing lags, rows missing weather, rows kept."""
    rows = with_weather(spark, data_dir, cutoff)
    lags = ("der_lag_1", "der_lag_2", "demand_velocity", "demand_velocity_lag_1")
    missing_lags = F.lit(False)
    for c in lags:
        missing_lags = missing_lags | F.col(c).isNull()
    missing_weather = F.col("temp").isNull() | F.col("precip").isNull()
    complete = F.lit(True)
    for c in list(MODEL_FEATURES) + [LABEL]:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    counts = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count(F.when(missing_lags, True)).alias("missing_lags"),
        F.count(F.when(missing_weather, True)).alias("missing_weather"),
        F.count(F.when(complete, True)).alias("kept"),
    )
    names = spark.createDataFrame([("train",), ("test",)], "split STRING")
    return names.join(counts, "split", "left").select(
        "split", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                   for c in ("labelled", "missing_lags", "missing_weather", "kept")]
    )


# DuckDB SQL over views named after the tables, stating what the jobs above
# return; the tests compare the jobs with it.


WEATHER_ARCHIVE_SQL = """
SELECT DISTINCT start_s, end_s, latitude, longitude, temperature_2m, precipitation FROM weather_payloads
WHERE end_s > start_s AND len(temperature_2m) > 0 AND len(temperature_2m) = len(precipitation)"""


def readings_sql(axis: str = "even") -> str:
    """CTE chain ending in ``readings`` (start_s, position, reading_ts, temp, precip)."""
    if axis == "even":
        offset = "(i * (end_s - start_s) * 1000000) // n"
    else:
        offset = "CASE WHEN n = 1 THEN 0 ELSE (i * (end_s - start_s) * 1000000) // (n - 1) END"
    return f"""
accepted AS (
    SELECT DISTINCT * FROM weather_payloads
    WHERE end_s > start_s AND len(temperature_2m) = len(precipitation) AND len(temperature_2m) > 0
),
positions AS (
    SELECT start_s, end_s, len(temperature_2m) AS n,
           UNNEST(range(len(temperature_2m))) AS i, temperature_2m, precipitation
    FROM accepted
),
readings AS (
    SELECT start_s, CAST(i AS INTEGER) AS position,
           make_timestamp(start_s * 1000000 + {offset}) AS reading_ts,
           temperature_2m[i + 1] AS temp, precipitation[i + 1] AS precip
    FROM positions
)"""


def series_sql(axis: str = "even") -> str:
    """CTE chain ending in ``series`` (time_bin, temp, precip)."""
    return readings_sql(axis) + """,
stamped AS (
    SELECT reading_ts, temp, precip FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY reading_ts
            ORDER BY start_s DESC, temp DESC NULLS LAST, precip DESC NULLS LAST) AS rn
        FROM readings)
    WHERE rn = 1
),
bounds AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, MIN(reading_ts)) AS lo,
           time_bucket(INTERVAL 15 MINUTE, MAX(reading_ts)) AS hi
    FROM stamped
),
grid AS (
    SELECT UNNEST(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS time_bin FROM bounds
),
series AS (
    SELECT g.time_bin, s.temp, s.precip
    FROM grid g ASOF LEFT JOIN stamped s ON g.time_bin >= s.reading_ts
)"""


SCAN_HOURLY_WEATHER_SQL = "WITH" + readings_sql() + "\nSELECT * FROM readings"

WEATHER_TIME_AXIS_SQL = "WITH" + readings_sql() + """
SELECT DISTINCT start_s, end_s, CAST(len(temperature_2m) AS INTEGER) AS n,
       ((end_s - start_s) * 1000000) // len(temperature_2m) AS step_us,
       make_timestamp(start_s * 1000000) AS first_reading_ts,
       make_timestamp(start_s * 1000000
           + (len(temperature_2m) - 1) * (((end_s - start_s) * 1000000) // len(temperature_2m)))
         AS last_reading_ts
FROM accepted"""

WEATHER_QUARANTINE_SQL = """
SELECT start_s, end_s, CAST(len(temperature_2m) AS INTEGER) AS temp_len,
       CAST(len(precipitation) AS INTEGER) AS precip_len,
       CASE WHEN end_s <= start_s THEN 'bad_period'
            WHEN len(temperature_2m) = 0 AND len(precipitation) = 0 THEN 'empty'
            ELSE 'length_mismatch' END AS reason
FROM weather_payloads
WHERE end_s <= start_s OR len(temperature_2m) <> len(precipitation)
   OR (len(temperature_2m) = 0 AND len(precipitation) = 0)"""

WEATHER_TO_QUARTER_HOURS_SQL = "WITH" + series_sql() + "\nSELECT * FROM series"
UPSAMPLE_WEATHER_SQL = WEATHER_TO_QUARTER_HOURS_SQL
WEATHER_INCLUSIVE_AXIS_SQL = "WITH" + series_sql("inclusive") + "\nSELECT * FROM series"

WEATHER_LOCAL_TIME_SQL = "WITH" + series_sql() + f""",
shifted AS (
    SELECT timezone('{CITY_TIME_ZONE}', timezone('UTC', time_bin)) AS local_bin, time_bin, temp, precip
    FROM series
)
SELECT local_bin AS time_bin, temp, precip FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY local_bin ORDER BY time_bin) AS rn FROM shifted)
WHERE rn = 1"""


def model_rows_sql(cutoff: str = DEFAULT_CUTOFF) -> str:
    """CTE chain ending in ``enriched`` (labelled rows with weather and hour features)
    and ``model_input`` (the complete rows)."""
    return labelled_sql(cutoff) + "," + series_sql() + """,
enriched AS (
    SELECT l.*, s.temp, s.precip, CAST(hour(l.time_bin) AS INTEGER) AS hour,
           sin(2 * pi() * hour(l.time_bin) / 24) AS hour_sin,
           cos(2 * pi() * hour(l.time_bin) / 24) AS hour_cos
    FROM labelled l LEFT JOIN series s USING (time_bin)
),
model_input AS (
    SELECT split, zone, time_bin, supply_elasticity, der_lag_1, der_lag_2, demand_velocity,
           demand_velocity_lag_1, temp, precip, hour_sin, hour_cos, hour, target_der
    FROM enriched
    WHERE supply_elasticity IS NOT NULL AND NOT isnan(supply_elasticity)
      AND der_lag_1 IS NOT NULL AND NOT isnan(der_lag_1)
      AND der_lag_2 IS NOT NULL AND NOT isnan(der_lag_2)
      AND demand_velocity IS NOT NULL AND demand_velocity_lag_1 IS NOT NULL
      AND temp IS NOT NULL AND NOT isnan(temp) AND precip IS NOT NULL AND NOT isnan(precip)
      AND target_der IS NOT NULL AND NOT isnan(target_der)
)"""


JOIN_WEATHER_SQL = "WITH" + model_rows_sql() + "\nSELECT split, zone, time_bin, temp, precip FROM enriched"

CYCLICAL_HOUR_SQL = "WITH" + model_rows_sql() + (
    "\nSELECT zone, time_bin, hour, hour_sin, hour_cos FROM enriched"
)

DROP_INCOMPLETE_SQL = "WITH" + model_rows_sql() + "\nSELECT split, zone, time_bin FROM model_input"

MODEL_INPUT_TABLE_SQL = "WITH" + model_rows_sql() + "\nSELECT * FROM model_input"

MODEL_MATRIX_SQL = "WITH" + model_rows_sql() + """
SELECT split, zone, time_bin,
       [supply_elasticity, der_lag_1, der_lag_2, CAST(demand_velocity AS DOUBLE),
        CAST(demand_velocity_lag_1 AS DOUBLE), temp, precip, hour_sin, hour_cos] AS features,
       target_der AS label
FROM model_input"""

INCOMPLETE_ROWS_REPORT_SQL = "WITH" + model_rows_sql() + """,
names(split) AS (VALUES ('train'), ('test')),
per_split AS (
    SELECT split, COUNT(*) AS labelled,
           COUNT(*) FILTER (WHERE der_lag_1 IS NULL OR der_lag_2 IS NULL OR demand_velocity IS NULL
                                  OR demand_velocity_lag_1 IS NULL) AS missing_lags,
           COUNT(*) FILTER (WHERE temp IS NULL OR precip IS NULL) AS missing_weather
    FROM enriched GROUP BY split
),
kept AS (SELECT split, COUNT(*) AS kept FROM model_input GROUP BY split)
SELECT n.split, CAST(COALESCE(labelled, 0) AS BIGINT) AS labelled,
       CAST(COALESCE(missing_lags, 0) AS BIGINT) AS missing_lags,
       CAST(COALESCE(missing_weather, 0) AS BIGINT) AS missing_weather,
       CAST(COALESCE(kept, 0) AS BIGINT) AS kept
FROM names n LEFT JOIN per_split USING (split) LEFT JOIN kept USING (split)"""
