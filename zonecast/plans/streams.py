"""Streaming jobs over the trip files in ``data_dir``, as functions of
(spark, data_dir).  Each job runs until everything that has landed is
processed and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.surge import surge_action, surge_level
from zonecast.operators import reports
from zonecast.operators.cells import with_surge_level
from zonecast.operators.model import predict
from zonecast.operators.weather import weather_series
from zonecast.plans.cells import (
    CELLS_SQL,
    SURGE_EPISODES_SQL,
    STANDARDIZE_TRIPS_SQL,
    ZONE_IMBALANCE_CELLS_SQL,
    surge_case_sql,
    trip_job_dir,
)
from zonecast.plans.features import TIME_SERIES_FEATURES_SQL
from zonecast.plans.modelling import candidate_rows, model_path, saved_model
from zonecast.plans.weather import series_sql
from zonecast.settings import ALERT_DER, DEFAULT_CUTOFF
from zonecast.sources.weather import scan_payloads
from zonecast.storage import checkpoint, job_dir
from zonecast.streaming import jobs


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return job_dir(spark, name, trip_job_dir(spark, data_dir))


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized trip records of both families, appended exactly once each."""
    return jobs.ingest_trips(spark, data_dir, _out(spark, data_dir, "stream_trip_ingest"))


def stream_zone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells kept current as records stream in; late records update their own bin."""
    store = jobs.maintain_cells(spark, data_dir, _out(spark, data_dir, "stream_zone_cells"))
    return with_surge_level(store.cells())


def stream_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone features kept equal to a rebuild over the current cells."""
    out = _out(spark, data_dir, "stream_zone_features")
    jobs.maintain_cells(spark, data_dir, out, features=True)
    return jobs.read_features(spark, out)


def stream_cells_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming cells enriched with the fixed city-wide weather of their bin."""
    out = _out(spark, data_dir, "stream_cells_with_weather")
    series = checkpoint(weather_series(scan_payloads(spark, data_dir)))
    jobs.maintain_cells(spark, data_dir, out, weather=series)
    return jobs.read_enriched(spark, out)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose current DER is at least 1.5, kept as records stream in."""
    return jobs.maintain_alerts(spark, data_dir, _out(spark, data_dir, "stream_surge_alerts"))


def stream_zone_cells_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells closed after a lateness allowance; later records are dropped."""
    return jobs.watermarked_cells(spark, data_dir, _out(spark, data_dir, "stream_zone_cells_watermarked"))


FORECAST_SCHEMA = "zone BIGINT, time_bin TIMESTAMP_NTZ, prediction DOUBLE, surge_level STRING, action STRING"


def stream_surge_forecasts(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF, files_per_batch: int | None = None
) -> DataFrame:
    """The saved model's forecast of every zone's next bin, replaced when late records change its features."""
    model = saved_model(spark, data_dir, cutoff)
    weather = checkpoint(weather_series(scan_payloads(spark, data_dir)))

    def forecasts(cells: DataFrame) -> DataFrame:
        found = predict(model, candidate_rows(cells, weather)).withColumns({
            "surge_level": surge_level(F.col("prediction")), "action": surge_action(F.col("prediction")),
        })
        return found.select("zone", "time_bin", "prediction", "surge_level", "action")

    out = job_dir(spark, "stream_surge_forecasts", trip_job_dir(spark, data_dir), model_path(spark, data_dir, cutoff))
    return jobs.maintain_by_zone(spark, data_dir, out, forecasts, FORECAST_SCHEMA, files_per_batch=files_per_batch)


EPISODE_SCHEMA = "zone BIGINT, first_bin TIMESTAMP_NTZ, last_bin TIMESTAMP_NTZ, bins BIGINT, peak_der DOUBLE, open BOOLEAN"


def episodes_with_end(cells: DataFrame) -> DataFrame:
    """Shortages per zone; ``open`` while the zone has no later cell."""
    latest = cells.groupBy("zone").agg(F.max("time_bin").alias("latest"))
    return reports.surge_episodes(cells, ALERT_DER).join(latest, "zone").select(
        "zone", F.col("start_bin").alias("first_bin"), F.col("end_bin").alias("last_bin"), F.col("cells").alias("bins"), "peak_der",
        (F.col("end_bin") == F.col("latest")).alias("open"),
    )


def stream_surge_episodes(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """When shortages began, how bad they got and when they ended, open ones included."""
    out = _out(spark, data_dir, "stream_surge_episodes")
    return jobs.maintain_by_zone(spark, data_dir, out, episodes_with_end, EPISODE_SCHEMA, files_per_batch=files_per_batch)


# DuckDB SQL for the tests: once every landed record is read, each maintained
# table equals the batch result over all records.
STREAM_TRIP_INGEST_SQL = STANDARDIZE_TRIPS_SQL
STREAM_ZONE_CELLS_SQL = ZONE_IMBALANCE_CELLS_SQL
STREAM_ZONE_FEATURES_SQL = TIME_SERIES_FEATURES_SQL
STREAM_SURGE_ALERTS_SQL = "WITH" + CELLS_SQL + f"""
SELECT time_bin, zone, demand, supply, der, {surge_case_sql("der")} AS surge_level
FROM cells WHERE der >= 1.5"""
STREAM_CELLS_WITH_WEATHER_SQL = "WITH" + CELLS_SQL + "," + series_sql() + """
SELECT c.time_bin, c.zone, c.demand, c.supply, c.der, s.temp, s.precip
FROM cells c LEFT JOIN series s USING (time_bin)"""

STREAM_SURGE_EPISODES_SQL = SURGE_EPISODES_SQL.replace("SELECT zone, MIN(time_bin) AS start_bin", "SELECT zone, MIN(time_bin) AS first_bin").replace(
    "AS end_bin, COUNT(*) AS cells", "AS last_bin, COUNT(*) AS bins").replace("AS peak_der", """AS peak_der,
       MAX(time_bin) = (SELECT MAX(time_bin) FROM cells c WHERE c.zone = numbered.zone) AS open""")
