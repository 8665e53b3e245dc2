"""Demand reports over the trips, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import demand
from zonecast.operators.cells import zone_cells
from zonecast.plans.cells import CELLS_SQL, TRIPS_SQL
from zonecast.sources.trips import union_trips


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cars are busy with a rider at each quarter hour, and where they will be free."""
    return demand.under_way(union_trips(spark, data_dir))


def demand_against_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones whose requests of the past hour stand out against the last four weeks."""
    return demand.against_usual(zone_cells(union_trips(spark, data_dir)))


def demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where riders ask for cars: requests by zone, weekday and hour with all subtotals."""
    return demand.totals(union_trips(spark, data_dir))


# DuckDB SQL over views named after the tables, stating what the jobs above return.

TRIPS_UNDER_WAY_SQL = "WITH" + TRIPS_SQL + """,
moments AS (
    SELECT pickup_zone, dropoff_zone, unnest(generate_series(
        time_bucket(INTERVAL 15 MINUTE, pickup_ts), dropoff_ts, INTERVAL 15 MINUTE)) AS time_bin, pickup_ts, dropoff_ts
    FROM trips WHERE pickup_ts < dropoff_ts
),
seen AS (SELECT * FROM moments WHERE pickup_ts <= time_bin AND time_bin < dropoff_ts),
sides AS (
    SELECT time_bin, pickup_zone AS zone, 1 AS f, 0 AS t FROM seen
    UNION ALL SELECT time_bin, dropoff_zone, 0, 1 FROM seen
)
SELECT time_bin, zone, CAST(SUM(f) AS BIGINT) AS from_here, CAST(SUM(t) AS BIGINT) AS to_here
FROM sides WHERE zone IS NOT NULL GROUP BY time_bin, zone"""

DEMAND_AGAINST_USUAL_SQL = "WITH" + CELLS_SQL + """,
days AS (SELECT DISTINCT CAST(time_bin AS DATE) AS day FROM cells),
weeks AS (SELECT unnest([0, 1, 2, 3, 4]) AS week),
moments AS (SELECT time_bin, zone, week, time_bin - week * INTERVAL 7 DAY AS at FROM cells, weeks),
sums AS (
    SELECT m.time_bin, m.zone, m.week, m.at, COALESCE(SUM(c.demand), 0) AS demand
    FROM moments m LEFT JOIN cells c ON c.zone = m.zone AND c.time_bin BETWEEN m.at - INTERVAL 45 MINUTE AND m.at
    GROUP BY ALL
),
known AS (SELECT s.*, d.day IS NOT NULL AS inside FROM sums s LEFT JOIN days d ON d.day = CAST(s.at AS DATE)),
usual AS (
    SELECT time_bin, zone, CAST(MAX(demand) FILTER (week = 0) AS BIGINT) AS past_hour,
           CAST(COUNT(*) FILTER (week > 0 AND inside) AS INTEGER) AS weeks, AVG(demand) FILTER (week > 0 AND inside) AS usual
    FROM known GROUP BY time_bin, zone
)
SELECT time_bin, zone, past_hour, weeks, usual, past_hour / NULLIF(usual, 0) AS ratio FROM usual"""

DEMAND_TOTALS_SQL = "WITH" + TRIPS_SQL + """,
keyed AS (
    SELECT pickup_zone AS zone, CAST(isodow(pickup_ts) AS INTEGER) AS weekday, CAST(hour(pickup_ts) AS INTEGER) AS hour FROM trips
)
SELECT GROUPING(zone) = 0 AS by_zone, GROUPING(weekday) = 0 AS by_weekday, GROUPING(hour) = 0 AS by_hour,
       zone, weekday, hour, COUNT(*) AS requests
FROM keyed GROUP BY CUBE (zone, weekday, hour) HAVING COUNT(*) > 0"""
