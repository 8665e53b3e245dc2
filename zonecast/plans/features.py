"""Jobs over the per-zone feature rows and the written splits, as functions of
(spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.surge import heuristic_score, surge_action, surge_level
from zonecast.functions.time import ntz
from zonecast.operators import cells as cell_ops
from zonecast.operators import features as feat_ops
from zonecast.operators import splits as split_ops
from zonecast.plans import trip_job
from zonecast.plans.cells import CELLS_SQL, surge_case_sql, trip_job_dir
from zonecast.settings import DEFAULT_AS_OF, DEFAULT_CUTOFF
from zonecast.sources import tables
from zonecast.sources.trips import union_trips
from zonecast.storage import job_dir, write_parquet


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.time_series_features(cell_ops.zone_cells(union_trips(spark, data_dir)))


def time_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, lag and velocity features for every cell, before any split."""
    return _features(spark, data_dir)


def target_der(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's next DER in the same zone."""
    return _features(spark, data_dir).select("zone", "time_bin", "der", "target_der")


def der_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """DER one and two cells back in the same zone."""
    return _features(spark, data_dir).select("zone", "time_bin", "der", "der_lag_1", "der_lag_2")


def demand_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in demand from the zone's previous cell."""
    return _features(spark, data_dir).select("zone", "time_bin", "demand", "demand_velocity")


def demand_velocity_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous cell's change in demand."""
    return _features(spark, data_dir).select(
        "zone", "time_bin", "demand_velocity", "demand_velocity_lag_1"
    )


def split_by_time(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Train or test for every feature row, by one date cutoff."""
    return split_ops.split_by_time(_features(spark, data_dir), cutoff).select(
        "zone", "time_bin", "split"
    )


def drop_unlabeled(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Feature rows that have a next-step label."""
    return trip_job.labelled_rows(cell_ops.zone_cells(union_trips(spark, data_dir)), cutoff).select(
        "split", "zone", "time_bin", "target_der", "der_lag_1", "der_lag_2"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base feature columns picked by name from the feature table, in table order.

    Only the table's schema is consulted; no data is read.
    """
    names = split_ops.select_features(_features(spark, data_dir).columns)
    return spark.createDataFrame(
        list(enumerate(names, start=1)), "position INT, feature STRING"
    )


def trips_to_labelled_splits(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """The whole trip job; returns the rows read back from the written splits."""
    splits_dir = trip_job.run_trip_job(spark, data_dir, trip_job_dir(spark, data_dir), cutoff)
    return tables.read_splits(spark, splits_dir)


def write_splits(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Write the train and test datasets that later jobs read, and read both back.

    Splits of changed inputs go to a folder of their own.
    """
    splits_dir = trip_job.run_trip_job(spark, data_dir, trip_job_dir(spark, data_dir), cutoff)
    return tables.read_splits(spark, splits_dir)


def read_splits(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Load the written train and test datasets, running the trip job if they
    are missing; reading itself fails clearly when train or test is absent."""
    splits_dir = trip_job.ensure_trip_job(spark, data_dir, trip_job_dir(spark, data_dir), cutoff)
    return tables.read_splits(spark, splits_dir)


def trips_job_restart(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rerun the trip job over its standing output folder and read the splits back.

    A finished cells checkpoint and finished splits of the same inputs are reused;
    anything that a stopped run left is replaced.
    """
    splits_dir = trip_job.run_trip_job(spark, data_dir, trip_job_dir(spark, data_dir), cutoff)
    return tables.read_splits(spark, splits_dir)


def split_summary(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Rows and data columns of each written split."""
    splits_dir = trip_job.ensure_trip_job(spark, data_dir, trip_job_dir(spark, data_dir), cutoff)
    return trip_job.split_report(spark, splits_dir)


def zone_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature rows with each zone's series in one file, in time order,
    and read them back with each row's position in its zone."""
    out = job_dir(spark, "zone_series", trip_job_dir(spark, data_dir))
    rows = feat_ops.zone_series_position(_features(spark, data_dir))
    laid_out = rows.repartition("zone").sortWithinPartitions("zone", "time_bin")
    write_parquet(laid_out, out)
    back = spark.read.parquet(out)
    return back.select("zone", "time_bin", "seq", "der", "target_der")


def split_boundary_leakage(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train rows whose label comes from the test period (features precede the split)."""
    feats = _features(spark, data_dir)
    next_bin = F.lead("time_bin", 1).over(feat_ops.zone_order())
    edge = ntz(cutoff)
    return (
        feats.select("zone", "time_bin", "target_der", next_bin.alias("next_time_bin"))
        .where((F.col("time_bin") < edge) & (F.col("next_time_bin") >= edge)
               & F.col("target_der").isNotNull())
        .select("zone", "time_bin", "next_time_bin", "target_der")
    )


def zone_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone: cells, cells after an empty bin, and the largest gap in minutes."""
    return feat_ops.gap_report(cell_ops.zone_cells(union_trips(spark, data_dir)))


def latest_per_zone(rows: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each zone's latest row with time_bin before ``as_of``.

    A grouped ``max_by`` keeps one candidate per zone and task before the
    shuffle, so no zone's rows are gathered whole.
    """
    before = rows.where(F.col("time_bin") < ntz(as_of))
    cols = [c for c in before.columns if c != "zone"]
    latest = F.max_by(F.struct(*cols), F.col("time_bin")).alias("r")
    return before.groupBy("zone").agg(latest).select("zone", "r.*")


def next_bin_heuristic_forecast(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Per zone, the baseline forecast of the next bin's DER from its latest cell."""
    latest = latest_per_zone(_features(spark, data_dir), as_of)
    score = heuristic_score(
        F.col("der_lag_1"), F.col("der_lag_2"), F.col("supply_elasticity"), F.col("demand_velocity")
    )
    scored = latest.select("zone", "time_bin", score.alias("score"))
    return scored.withColumns({
        "surge_level": surge_level(F.col("score")),
        "action": surge_action(F.col("score")),
    })




# DuckDB SQL over views named after the tables, stating what the jobs above
# return; the tests compare the jobs with it.

FEATURES_SQL = CELLS_SQL + """,
features AS (
    SELECT zone, time_bin, demand, supply, supply_elasticity, der,
           LEAD(der, 1) OVER w AS target_der,
           LAG(der, 1) OVER w AS der_lag_1,
           LAG(der, 2) OVER w AS der_lag_2,
           demand - LAG(demand, 1) OVER w AS demand_velocity,
           LAG(demand, 1) OVER w - LAG(demand, 2) OVER w AS demand_velocity_lag_1
    FROM cells
    WINDOW w AS (PARTITION BY zone ORDER BY time_bin)
)"""


def labelled_sql(cutoff: str = DEFAULT_CUTOFF) -> str:
    """CTE chain ending in ``labelled``: split rows with a label."""
    return FEATURES_SQL + f""",
labelled AS (
    SELECT CASE WHEN time_bin < TIMESTAMP '{cutoff}' THEN 'train' ELSE 'test' END AS split, *
    FROM features WHERE target_der IS NOT NULL
)"""


LABELLED_SELECT = """
SELECT split, zone, time_bin, demand, supply, supply_elasticity, der, target_der,
       der_lag_1, der_lag_2, demand_velocity, demand_velocity_lag_1
FROM labelled"""

TIME_SERIES_FEATURES_SQL = "WITH" + FEATURES_SQL + "\nSELECT * FROM features"

TARGET_DER_SQL = "WITH" + FEATURES_SQL + "\nSELECT zone, time_bin, der, target_der FROM features"

DER_LAGS_SQL = "WITH" + FEATURES_SQL + "\nSELECT zone, time_bin, der, der_lag_1, der_lag_2 FROM features"

DEMAND_VELOCITY_SQL = "WITH" + FEATURES_SQL + "\nSELECT zone, time_bin, demand, demand_velocity FROM features"

DEMAND_VELOCITY_LAG_SQL = "WITH" + FEATURES_SQL + (
    "\nSELECT zone, time_bin, demand_velocity, demand_velocity_lag_1 FROM features"
)

SPLIT_BY_TIME_SQL = "WITH" + FEATURES_SQL + f"""
SELECT zone, time_bin,
       CASE WHEN time_bin < TIMESTAMP '{DEFAULT_CUTOFF}' THEN 'train' ELSE 'test' END AS split
FROM features"""

DROP_UNLABELED_SQL = "WITH" + labelled_sql() + """
SELECT split, zone, time_bin, target_der, der_lag_1, der_lag_2 FROM labelled"""

TRIPS_TO_LABELLED_SPLITS_SQL = "WITH" + labelled_sql() + LABELLED_SELECT
WRITE_SPLITS_SQL = TRIPS_TO_LABELLED_SPLITS_SQL
READ_SPLITS_SQL = TRIPS_TO_LABELLED_SPLITS_SQL
TRIPS_JOB_RESTART_SQL = TRIPS_TO_LABELLED_SPLITS_SQL

SELECT_FEATURES_SQL = """
SELECT * FROM (VALUES (1, 'supply_elasticity'), (2, 'der_lag_1'), (3, 'der_lag_2'),
                      (4, 'demand_velocity'), (5, 'demand_velocity_lag_1')) AS t(position, feature)"""

SPLIT_SUMMARY_SQL = "WITH" + labelled_sql() + """,
names(split) AS (VALUES ('train'), ('test'))
SELECT n.split, CAST(COUNT(l.zone) AS BIGINT) AS rows, 11 AS columns
FROM names n LEFT JOIN labelled l USING (split)
GROUP BY n.split"""

ZONE_SERIES_SQL = "WITH" + FEATURES_SQL + """
SELECT zone, time_bin, ROW_NUMBER() OVER (PARTITION BY zone ORDER BY time_bin) AS seq,
       der, target_der
FROM features"""

SPLIT_BOUNDARY_LEAKAGE_SQL = "WITH" + FEATURES_SQL + f""",
nexts AS (
    SELECT zone, time_bin, target_der,
           LEAD(time_bin) OVER (PARTITION BY zone ORDER BY time_bin) AS next_time_bin
    FROM features
)
SELECT zone, time_bin, next_time_bin, target_der FROM nexts
WHERE time_bin < TIMESTAMP '{DEFAULT_CUTOFF}' AND next_time_bin >= TIMESTAMP '{DEFAULT_CUTOFF}'
  AND target_der IS NOT NULL"""

ZONE_GAP_REPORT_SQL = "WITH" + CELLS_SQL + """,
gaps AS (
    SELECT zone,
           date_diff('minute', LAG(time_bin) OVER (PARTITION BY zone ORDER BY time_bin), time_bin) AS gap
    FROM cells
)
SELECT zone, CAST(COUNT(*) AS BIGINT) AS cells,
       CAST(COUNT(*) FILTER (WHERE gap > 15) AS BIGINT) AS after_gap,
       CAST(MAX(gap) AS BIGINT) AS max_gap_minutes
FROM gaps GROUP BY zone"""

NEXT_BIN_HEURISTIC_FORECAST_SQL = "WITH" + FEATURES_SQL + f""",
latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY zone ORDER BY time_bin DESC) AS rn
    FROM features WHERE time_bin < TIMESTAMP '{DEFAULT_AS_OF}'
),
scored AS (
    SELECT zone, time_bin,
           der_lag_1 * 0.4 + der_lag_2 * 0.2 + supply_elasticity * 0.3
             + (CAST(demand_velocity AS DOUBLE) / 10.0) * 0.1 AS score
    FROM latest WHERE rn = 1
)
SELECT zone, time_bin, score, {surge_case_sql("score")} AS surge_level,
       {surge_case_sql("score", ("reduce_drivers", "no_change", "add_drivers", "surge_pricing", "maximum_pricing"))} AS action
FROM scored"""
