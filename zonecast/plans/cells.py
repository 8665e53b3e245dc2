"""Jobs over trips and cells, each a function of (spark, data_dir).

``data_dir`` is a folder holding the trip files of both families.  Every job
reads the whole of its tables and returns a lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators import cells as cell_ops
from zonecast.operators import reports
from zonecast.plans import trip_job
from zonecast.settings import SURGE_BOUNDS, SURGE_LEVELS
from zonecast.sources import trips as trip_src
from zonecast.storage import job_dir


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_src.union_trips(spark, data_dir)


def scan_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-hail records, four columns, declared schema; empty when no files."""
    return trip_src.scan_yellow_trips(spark, data_dir)


def scan_fhvhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride-hail records, four columns, declared schema; empty when no files."""
    return trip_src.scan_fhvhv_trips(spark, data_dir)


def standardize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both families in the common trip schema, tagged with their family."""
    return trip_src.standardize_trips(spark, data_dir)


def union_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips of the families present; an error when none has files."""
    return _trips(spark, data_dir)


def time_bin_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with their 15-minute pickup bin; trips without pickup time dropped."""
    return cell_ops.time_bin_trips(_trips(spark, data_dir))


def demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per (pickup bin, pickup zone)."""
    return cell_ops.demand_by_zone(_trips(spark, data_dir))


def supply_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving drivers per (pickup bin, dropoff zone)."""
    return cell_ops.supply_by_zone(_trips(spark, data_dir))


def join_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and supply matched into cells, absent side 0, from one scan of the trips."""
    return cell_ops.cell_counts(_trips(spark, data_dir))


def supply_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers per request in each cell, 0 without requests."""
    cells = cell_ops.zone_cells(_trips(spark, data_dir))
    return cells.select("time_bin", "zone", "demand", "supply", "supply_elasticity")


def demand_excess_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per arriving driver in each cell, 1 without drivers."""
    cells = cell_ops.zone_cells(_trips(spark, data_dir))
    return cells.select("time_bin", "zone", "demand", "supply", "der")


def zone_imbalance_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which zones were short of drivers, and when: cells with ratios and surge level."""
    return cell_ops.with_surge_level(cell_ops.zone_cells(_trips(spark, data_dir)))


def supply_by_dropoff_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with supply binned by dropoff time instead of pickup time."""
    return cell_ops.zone_cells(_trips(spark, data_dir), supply_time="dropoff")


def surge_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cells fall in each surge level."""
    return reports.level_counts(cell_ops.zone_cells(_trips(spark, data_dir)))


def cells_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date, whether the cells account for every usable trip."""
    trips = _trips(spark, data_dir)
    return reports.reconcile_by_date(trips, cell_ops.zone_cells(trips))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: repeats, missing keys, unknown zones, reversed times, stray dates."""
    parts = []
    for family in (trip_src.YELLOW, trip_src.FHVHV):
        pickup, dropoff = trip_src.FAMILIES[family][2]
        raw = trip_src.scan_records(spark, data_dir, family)
        parts.append(reports.trip_quality(raw, family, pickup, dropoff))
    return parts[0].unionByName(parts[1])


def approx_hot_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with at least 1% of all requests, with counts and shares."""
    return reports.hot_zones(_trips(spark, data_dir))


def approx_der_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of der per zone."""
    return reports.der_percentiles(cell_ops.zone_cells(_trips(spark, data_dir)))


def trip_job_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder of the trip job for the inputs in ``data_dir``."""
    return job_dir(spark, "trip_job", os.path.abspath(data_dir) if "://" not in data_dir else data_dir)


def checkpoint_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells (replacing earlier output) and return the rows read back."""
    return trip_job.checkpoint_cells(spark, data_dir, trip_job_dir(spark, data_dir), reuse=False)




# DuckDB SQL over views named after the tables, stating what the jobs above
# return; the tests compare the jobs with it on an independent engine.

TRIPS_SQL = """
trips AS (
    SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           CAST(PULocationID AS BIGINT) AS pickup_zone, CAST(DOLocationID AS BIGINT) AS dropoff_zone
    FROM yellow_tripdata
    UNION ALL
    SELECT pickup_datetime, dropoff_datetime,
           CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT)
    FROM fhvhv_tripdata
)"""

CELLS_SQL = TRIPS_SQL + """,
contributions AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS time_bin, pickup_zone AS zone, 1 AS d, 0 AS s
    FROM trips WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL
    UNION ALL
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts), dropoff_zone, 0, 1
    FROM trips WHERE pickup_ts IS NOT NULL AND dropoff_zone IS NOT NULL
),
counts AS (
    SELECT time_bin, zone, CAST(SUM(d) AS BIGINT) AS demand, CAST(SUM(s) AS BIGINT) AS supply
    FROM contributions GROUP BY time_bin, zone
),
cells AS (
    SELECT time_bin, zone, demand, supply,
           CASE WHEN demand > 0 THEN CAST(supply AS DOUBLE) / demand ELSE 0.0 END AS supply_elasticity,
           CASE WHEN supply > 0 THEN CAST(demand AS DOUBLE) / supply ELSE 1.0 END AS der
    FROM counts
)"""


def surge_case_sql(value: str, names: tuple[str, ...] | None = None) -> str:
    """SQL CASE giving the surge band name of ``value`` (null or NaN gives NULL)."""
    names = names or SURGE_LEVELS
    parts = [f"CASE WHEN {value} IS NULL OR isnan({value}) THEN NULL"]
    parts += [f"WHEN {value} < {b} THEN '{n}'" for b, n in zip(SURGE_BOUNDS, names)]
    parts.append(f"ELSE '{names[-1]}' END")
    return " ".join(parts)


SCAN_YELLOW_TRIPS_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID
FROM yellow_tripdata"""

SCAN_FHVHV_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime,
       CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID
FROM fhvhv_tripdata"""

STANDARDIZE_TRIPS_SQL = """
SELECT 'yellow' AS family, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       CAST(PULocationID AS BIGINT) AS pickup_zone, CAST(DOLocationID AS BIGINT) AS dropoff_zone
FROM yellow_tripdata
UNION ALL
SELECT 'fhvhv', pickup_datetime, dropoff_datetime,
       CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT)
FROM fhvhv_tripdata"""

UNION_TRIPS_SQL = "WITH" + TRIPS_SQL + "\nSELECT * FROM trips"

TIME_BIN_TRIPS_SQL = "WITH" + TRIPS_SQL + """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS time_bin, pickup_ts, dropoff_ts,
       pickup_zone, dropoff_zone
FROM trips WHERE pickup_ts IS NOT NULL"""

DEMAND_BY_ZONE_SQL = "WITH" + TRIPS_SQL + """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS time_bin, pickup_zone AS zone,
       CAST(COUNT(*) AS BIGINT) AS demand
FROM trips WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL
GROUP BY 1, 2"""

SUPPLY_BY_ZONE_SQL = "WITH" + TRIPS_SQL + """
SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS time_bin, dropoff_zone AS zone,
       CAST(COUNT(*) AS BIGINT) AS supply
FROM trips WHERE pickup_ts IS NOT NULL AND dropoff_zone IS NOT NULL
GROUP BY 1, 2"""

JOIN_DEMAND_SUPPLY_SQL = "WITH" + CELLS_SQL + """
SELECT time_bin, zone, demand, supply FROM cells"""

SUPPLY_ELASTICITY_SQL = "WITH" + CELLS_SQL + """
SELECT time_bin, zone, demand, supply, supply_elasticity FROM cells"""

DEMAND_EXCESS_RATIO_SQL = "WITH" + CELLS_SQL + """
SELECT time_bin, zone, demand, supply, der FROM cells"""

ZONE_IMBALANCE_CELLS_SQL = "WITH" + CELLS_SQL + f"""
SELECT time_bin, zone, demand, supply, supply_elasticity, der,
       {surge_case_sql("der")} AS surge_level
FROM cells"""

CHECKPOINT_CELLS_SQL = "WITH" + CELLS_SQL + "\nSELECT * FROM cells"

SUPPLY_BY_DROPOFF_TIME_SQL = "WITH" + TRIPS_SQL + """,
contributions AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, pickup_ts) AS time_bin, pickup_zone AS zone, 1 AS d, 0 AS s
    FROM trips WHERE pickup_ts IS NOT NULL AND pickup_zone IS NOT NULL
    UNION ALL
    SELECT time_bucket(INTERVAL 15 MINUTE, dropoff_ts), dropoff_zone, 0, 1
    FROM trips WHERE dropoff_ts IS NOT NULL AND dropoff_zone IS NOT NULL
),
counts AS (
    SELECT time_bin, zone, CAST(SUM(d) AS BIGINT) AS demand, CAST(SUM(s) AS BIGINT) AS supply
    FROM contributions GROUP BY time_bin, zone
)
SELECT time_bin, zone, demand, supply,
       CASE WHEN demand > 0 THEN CAST(supply AS DOUBLE) / demand ELSE 0.0 END AS supply_elasticity,
       CASE WHEN supply > 0 THEN CAST(demand AS DOUBLE) / supply ELSE 1.0 END AS der
FROM counts"""

SURGE_LEVEL_COUNTS_SQL = "WITH" + CELLS_SQL + f""",
levels(ord, surge_level) AS (
    VALUES (0, 'Low Demand'), (1, 'Normal'), (2, 'Moderate Surge'), (3, 'High Surge'),
           (4, 'Extreme Surge')
),
counted AS (
    SELECT {surge_case_sql("der")} AS surge_level, COUNT(*) AS cells FROM cells GROUP BY 1
)
SELECT l.surge_level, CAST(COALESCE(c.cells, 0) AS BIGINT) AS cells,
       COALESCE(c.cells, 0) / CAST((SELECT COUNT(*) FROM cells) AS DOUBLE) AS share
FROM levels l LEFT JOIN counted c USING (surge_level)"""

CELLS_RECONCILIATION_SQL = "WITH" + CELLS_SQL + """,
by_trips AS (
    SELECT CAST(pickup_ts AS DATE) AS pickup_date, COUNT(*) AS trips,
           COUNT(pickup_zone) AS pickup_usable, COUNT(dropoff_zone) AS dropoff_usable
    FROM trips WHERE pickup_ts IS NOT NULL GROUP BY 1
),
by_cells AS (
    SELECT CAST(time_bin AS DATE) AS pickup_date, SUM(demand) AS demand, SUM(supply) AS supply
    FROM cells GROUP BY 1
)
SELECT pickup_date, CAST(trips AS BIGINT) AS trips, CAST(pickup_usable AS BIGINT) AS pickup_usable,
       CAST(dropoff_usable AS BIGINT) AS dropoff_usable, CAST(COALESCE(demand, 0) AS BIGINT) AS demand,
       CAST(COALESCE(supply, 0) AS BIGINT) AS supply,
       COALESCE(demand, 0) = pickup_usable AND COALESCE(supply, 0) = dropoff_usable AS ok
FROM by_trips FULL JOIN by_cells USING (pickup_date)"""

TRIP_QUALITY_REPORT_SQL = """
WITH y AS (
    SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS pz, DOLocationID AS dz
    FROM yellow_tripdata
), f AS (
    SELECT pickup_datetime AS p, dropoff_datetime AS d, PULocationID AS pz, DOLocationID AS dz
    FROM fhvhv_tripdata
)
SELECT 'yellow' AS family, (SELECT COUNT(*) FROM yellow_tripdata) AS rows,
       (SELECT COUNT(*) FROM yellow_tripdata)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM yellow_tripdata)) AS repeated_rows,
       COUNT(*) FILTER (WHERE p IS NULL) AS null_pickup_ts,
       COUNT(*) FILTER (WHERE pz IS NULL) AS null_pickup_zone,
       COUNT(*) FILTER (WHERE dz IS NULL) AS null_dropoff_zone,
       COUNT(*) FILTER (WHERE pz IN (264, 265) OR dz IN (264, 265)) AS unknown_zone,
       COUNT(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL AND d < p) AS reversed,
       COUNT(*) FILTER (WHERE p IS NOT NULL AND (p < TIMESTAMP '2025-01-01' OR p >= TIMESTAMP '2025-04-01'))
         AS outside_span
FROM y
UNION ALL
SELECT 'fhvhv', (SELECT COUNT(*) FROM fhvhv_tripdata),
       (SELECT COUNT(*) FROM fhvhv_tripdata)
         - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM fhvhv_tripdata)),
       COUNT(*) FILTER (WHERE p IS NULL), COUNT(*) FILTER (WHERE pz IS NULL),
       COUNT(*) FILTER (WHERE dz IS NULL),
       COUNT(*) FILTER (WHERE pz IN (264, 265) OR dz IN (264, 265)),
       COUNT(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL AND d < p),
       COUNT(*) FILTER (WHERE p IS NOT NULL AND (p < TIMESTAMP '2025-01-01' OR p >= TIMESTAMP '2025-04-01'))
FROM f"""


def zone_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and hour of day: cells, mean DER and share of surge cells."""
    return reports.zone_hour_profile(cell_ops.zone_cells(_trips(spark, data_dir)))


def surge_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of back-to-back cells at DER 1.5 or more, per zone."""
    return reports.surge_episodes(cell_ops.zone_cells(_trips(spark, data_dir)))


ZONE_HOUR_PROFILE_SQL = "WITH" + CELLS_SQL + """
SELECT zone, CAST(hour(time_bin) AS INTEGER) AS hour, COUNT(*) AS cells, AVG(der) AS mean_der,
       COUNT(*) FILTER (WHERE der >= 1.2) / CAST(COUNT(*) AS DOUBLE) AS surge_share
FROM cells GROUP BY 1, 2"""

SURGE_EPISODES_SQL = "WITH" + CELLS_SQL + """,
marked AS (
    SELECT zone, time_bin, der, der >= 1.5 AS surge,
           LAG(der >= 1.5) OVER w AS prev_surge, LAG(time_bin) OVER w AS prev_bin
    FROM cells WINDOW w AS (PARTITION BY zone ORDER BY time_bin)
),
numbered AS (
    SELECT *, SUM(CASE WHEN COALESCE(prev_surge, false)
                            AND prev_bin = time_bin - INTERVAL 15 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY zone ORDER BY time_bin ROWS UNBOUNDED PRECEDING) AS episode
    FROM marked WHERE surge
)
SELECT zone, MIN(time_bin) AS start_bin, MAX(time_bin) AS end_bin, COUNT(*) AS cells,
       MAX(der) AS peak_der
FROM numbered GROUP BY zone, episode"""
