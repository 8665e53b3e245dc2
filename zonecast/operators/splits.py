"""Train/test split by one date cutoff, label filtering and feature picking."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.time import ntz
from zonecast.settings import DEFAULT_CUTOFF

SPLITS = ("train", "test")

_FEATURE_NAME = re.compile("lag|elasticity|velocity", re.IGNORECASE)


def split_by_time(df: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Add ``split``: 'train' when time_bin < cutoff (naive), else 'test'.

    Features are computed before this step, so a zone's last train row can
    take its label from the first test cell.
    """
    return df.withColumn(
        "split",
        F.when(F.col("time_bin") < ntz(cutoff), F.lit("train")).otherwise(F.lit("test")),
    )


def drop_unlabeled(df: DataFrame) -> DataFrame:
    """Drop rows without a next-step label (each zone's last cell); null lags stay."""
    return df.where(F.col("target_der").isNotNull())


def select_features(columns: list[str]) -> list[str]:
    """Base feature columns: names containing lag, elasticity or velocity, in order."""
    return [c for c in columns if _FEATURE_NAME.search(c)]


def split_counts(df: DataFrame) -> DataFrame:
    """Rows per split, with both splits present even when one is empty."""
    counts = df.agg(*(F.count_if(F.col("split") == split).alias(split) for split in SPLITS))
    rows = (F.struct(F.lit(split).alias("split"), F.col(split).alias("rows")) for split in SPLITS)
    return counts.select(F.inline(F.array(*rows)))
