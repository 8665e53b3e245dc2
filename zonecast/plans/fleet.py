"""Fleet reports, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.time import ntz
from zonecast.operators import dispatch, drift, fleet, repeats, reports, scoring, waits
from zonecast.operators import weather as wx
from zonecast.plans import trip_job
from zonecast.plans.cells import trip_job_dir, zone_imbalance_cells
from zonecast.plans.modelling import predict_der, saved_model, scored_test_rows
from zonecast.plans.weather import model_input_table, weather_local_time
from zonecast.settings import CITY_TIME_ZONE, DEFAULT_CUTOFF
from zonecast.sources.files import files_digest
from zonecast.sources.trips import FAMILIES, FHVHV, scan_records, union_trips
from zonecast.sources.weather import scan_payloads
from zonecast.storage import is_complete, job_dir, write_parquet


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical driving time from each zone to each other, to tell which drivers can reach a shortage."""
    return fleet.travel_times(union_trips(spark, data_dir))


def ride_outcomes_by_surge_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether riders waited longer and paid more where the cells say drivers were short."""
    return fleet.outcomes_by_level(scan_records(spark, data_dir, FHVHV), zone_imbalance_cells(spark, data_dir))


def rain_effect_by_hour(spark: SparkSession, data_dir: str, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Whether rain brings more requests and shortages at the same hour of day."""
    return fleet.rain_effect(zone_imbalance_cells(spark, data_dir), weather_local_time(spark, data_dir, time_zone))


def weather_days_to_fetch(
    spark: SparkSession, data_dir: str, first_day: str = "2025-01-01", last_day: str = "2025-03-31"
) -> DataFrame:
    """Days whose weather must be fetched again, over responses saved in any layout."""
    payloads = scan_payloads(spark, data_dir)
    return fleet.incomplete_weather_days(
        wx.readings(payloads), wx.quarantine(payloads), zone_imbalance_cells(spark, data_dir), first_day, last_day
    )


def forecast_error_by_zone(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Zones with the test error of the model and of the fixed baseline score."""
    return fleet.error_by_zone(scoring.baseline_score(scored_test_rows(spark, data_dir, cutoff)))


def surge_episode_forecast_hits(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Share of the surge episodes after the cutoff that the model saw coming, by length."""
    # The cells that the model's input comes from, so the trips are read once.
    cells = trip_job.checkpoint_cells(spark, data_dir, trip_job_dir(spark, data_dir))
    episodes = reports.surge_episodes(cells).where(F.col("start_bin") > ntz(cutoff))
    return fleet.episode_hits(episodes, predict_der(spark, data_dir, cutoff))


def driver_signals(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Where to send drivers from, for every zone forecast to run short in the next bin."""
    return fleet.nearest_spare_zone(
        predict_der(spark, data_dir, cutoff), zone_imbalance_cells(spark, data_dir), zone_travel_times(spark, data_dir)
    )


def model_input_importance(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How much each forecast input matters to the saved model."""
    test = model_input_table(spark, data_dir, cutoff).where(F.col("split") == "test")
    return fleet.input_importance(saved_model(spark, data_dir, cutoff), test)


def driver_assignment(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """How many drivers each zone sends to zones forecast to run short, without promising any driver twice."""
    return dispatch.assign_drivers(
        predict_der(spark, data_dir, cutoff), zone_imbalance_cells(spark, data_dir), zone_travel_times(spark, data_dir)
    )


def daily_wait_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored summaries of riders' waits, made from the trips when they are new or have changed."""
    path = job_dir(spark, "daily_waits", data_dir, files_digest(spark, data_dir, FAMILIES[FHVHV][0]), waits.SKETCH_SIZE)
    if not is_complete(spark, path):
        write_parquet(waits.daily_waits(scan_records(spark, data_dir, FHVHV)), path)
    return spark.read.parquet(path)


def wait_percentiles(spark: SparkSession, data_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """How long riders wait in each zone over any period, from the stored daily summaries alone."""
    return waits.wait_percentiles(daily_wait_summaries(spark, data_dir), first_day, last_day)


def driver_drift(spark: SparkSession, data_dir: str, empty: float = drift.EMPTY_SHARE) -> DataFrame:
    """Where drivers would gather by following their riders, against where requests come from."""
    return drift.driver_shares(union_trips(spark, data_dir), empty)


def trips_reported_twice(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Ride-hail rides that were reported more than once and count as more demand than there was."""
    return repeats.reported_twice(scan_records(spark, data_dir, FHVHV), seconds)
