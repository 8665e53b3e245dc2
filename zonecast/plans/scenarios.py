"""Scenario and forecast labelling jobs, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.parsing import BLANK, CLEAN_NUMBER, LEADING_NUMBER
from zonecast.operators import scoring
from zonecast.plans.cells import surge_case_sql
from zonecast.plans.weather import model_input_table, model_rows_sql
from zonecast.settings import DEFAULT_CUTOFF, FACTOR_NAMES, LABEL, SURGE_ACTIONS
from zonecast.sources.scenarios import INPUT_FIELDS, scan_scenarios


def _coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.coerce_scenarios(scan_scenarios(spark, data_dir))


def coerce_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight typed fields of every scenario as numbers."""
    return _coerced(spark, data_dir)


def heuristic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline score of every scenario."""
    return scoring.baseline_score(_coerced(spark, data_dir)).select("scenario_id", "score")


def surge_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surge level of every scenario's baseline score."""
    scored = scoring.with_labels(scoring.baseline_score(_coerced(spark, data_dir)), "score")
    return scored.select("scenario_id", "score", "surge_level")


def surge_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suggested action for every scenario's baseline score."""
    scored = scoring.with_labels(scoring.baseline_score(_coerced(spark, data_dir)), "score")
    return scored.select("scenario_id", "score", "action")


def key_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five key factor flags of every scenario, and the list of true ones."""
    flagged = scoring.with_factors(_coerced(spark, data_dir), as_list=True)
    return flagged.select("scenario_id", *FACTOR_NAMES, "factors")


def scenario_field_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed field, counts of null, blank, non-numeric, trailing-text and clean values."""
    return scoring.field_issues(scan_scenarios(spark, data_dir))


def scenario_surge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole form flow over the table: numbers, score, level, action, flags."""
    scored = scoring.with_labels(scoring.baseline_score(_coerced(spark, data_dir)), "score")
    return scoring.with_factors(scored).select(
        "scenario_id", "score", "surge_level", "action", *FACTOR_NAMES
    )


def cell_forecast_labels(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Baseline score, level, action and flags for every model input row."""
    rows = scoring.baseline_score(model_input_table(spark, data_dir, cutoff))
    labelled = scoring.with_factors(scoring.with_labels(rows, "score"))
    return labelled.select(
        "split", "zone", "time_bin", "score", "surge_level", "action", *FACTOR_NAMES
    )


def heuristic_baseline_mae(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Mean absolute error of the baseline score against the label, per split."""
    rows = scoring.baseline_score(model_input_table(spark, data_dir, cutoff))
    per_split = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col(LABEL) - F.col("score"))).alias("mae"),
    )
    names = spark.createDataFrame([("train",), ("test",)], "split STRING")
    return names.join(per_split, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "mae"
    )




# DuckDB SQL over views named after the tables, stating what the jobs above
# return; the tests compare the jobs with it.


def _number_sql(field: str) -> str:
    value = f"TRY_CAST(NULLIF(regexp_extract({field}, '{LEADING_NUMBER}', 1), '') AS DOUBLE)"
    return (
        f"CASE WHEN {value} IS NULL OR isnan({value}) OR isinf({value}) THEN 0.0 "
        f"ELSE {value} + 0.0 END"
    )


COERCED_SQL = """
coerced AS (
    SELECT scenario_id, """ + ",\n           ".join(
    f"{_number_sql(f)} AS {f}" for f in INPUT_FIELDS
) + """
    FROM scenarios
)"""

SCORE_SQL = (
    "der_lag_1 * 0.4 + der_lag_2 * 0.2 + supply_elasticity * 0.3"
    " + (CAST(demand_velocity AS DOUBLE) / 10.0) * 0.1"
)

FLAGS_SQL = """precip > 1.0 AS rain, hour >= 7 AND hour <= 9 AS morning_rush,
       hour >= 17 AND hour <= 19 AS evening_rush, demand_velocity > 20.0 AS high_velocity,
       supply_elasticity < 0.5 AS low_supply"""

COERCE_SCENARIOS_SQL = "WITH" + COERCED_SQL + "\nSELECT * FROM coerced"

HEURISTIC_SCORE_SQL = "WITH" + COERCED_SQL + f"\nSELECT scenario_id, {SCORE_SQL} AS score FROM coerced"

_SCORED = "WITH" + COERCED_SQL + f""",
scored AS (SELECT *, {SCORE_SQL} AS score FROM coerced)"""

SURGE_LEVEL_SQL = _SCORED + f"""
SELECT scenario_id, score, {surge_case_sql("score")} AS surge_level FROM scored"""

SURGE_ACTION_SQL = _SCORED + f"""
SELECT scenario_id, score, {surge_case_sql("score", SURGE_ACTIONS)} AS action FROM scored"""

KEY_FACTORS_SQL = "WITH" + COERCED_SQL + f""",
flagged AS (SELECT scenario_id, {FLAGS_SQL} FROM coerced)
SELECT *, list_filter(
    [CASE WHEN rain THEN 'rain' END, CASE WHEN morning_rush THEN 'morning_rush' END,
     CASE WHEN evening_rush THEN 'evening_rush' END, CASE WHEN high_velocity THEN 'high_velocity' END,
     CASE WHEN low_supply THEN 'low_supply' END], lambda x: x IS NOT NULL) AS factors
FROM flagged"""

SCENARIO_SURGE_REPORT_SQL = _SCORED + f"""
SELECT scenario_id, score, {surge_case_sql("score")} AS surge_level,
       {surge_case_sql("score", SURGE_ACTIONS)} AS action, {FLAGS_SQL}
FROM scored"""


def _class_sql(field: str) -> str:
    return (
        f"CASE WHEN {field} IS NULL THEN 'null' "
        f"WHEN regexp_matches({field}, '{BLANK}') THEN 'blank' "
        f"WHEN NOT regexp_matches({field}, '{LEADING_NUMBER}') THEN 'no_number' "
        f"WHEN regexp_matches({field}, '{CLEAN_NUMBER}') THEN 'clean' "
        f"ELSE 'trailing_text' END"
    )


SCENARIO_FIELD_ISSUES_SQL = "WITH classes AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT '{f}' AS field, {_class_sql(f)} AS cls FROM scenarios" for f in INPUT_FIELDS
) + """
)
SELECT field,
       CAST(COUNT(*) FILTER (WHERE cls = 'null') AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE cls = 'blank') AS BIGINT) AS blank,
       CAST(COUNT(*) FILTER (WHERE cls = 'no_number') AS BIGINT) AS no_number,
       CAST(COUNT(*) FILTER (WHERE cls = 'trailing_text') AS BIGINT) AS trailing_text,
       CAST(COUNT(*) FILTER (WHERE cls = 'clean') AS BIGINT) AS clean
FROM classes GROUP BY field"""

CELL_FORECAST_LABELS_SQL = "WITH" + model_rows_sql() + f""",
scored AS (SELECT *, {SCORE_SQL} AS score FROM model_input)
SELECT split, zone, time_bin, score, {surge_case_sql("score")} AS surge_level,
       {surge_case_sql("score", SURGE_ACTIONS)} AS action, {FLAGS_SQL}
FROM scored"""

HEURISTIC_BASELINE_MAE_SQL = "WITH" + model_rows_sql() + f""",
names(split) AS (VALUES ('train'), ('test')),
per_split AS (
    SELECT split, COUNT(*) AS rows, AVG(abs(target_der - ({SCORE_SQL}))) AS mae
    FROM model_input GROUP BY split
)
SELECT n.split, CAST(COALESCE(rows, 0) AS BIGINT) AS rows, mae
FROM names n LEFT JOIN per_split USING (split)"""
