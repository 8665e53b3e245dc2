"""Numbers rows in order, however many of them belong to one group."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.tables import written

# Rows of one task differ in the lower bits of ``monotonically_increasing_id``.
TASK_BITS = 33


def in_order(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """``rows`` written in ranges, nulls first, with ``place``: a number that grows in their order."""
    laid = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    return written(laid.withColumn("place", F.monotonically_increasing_id()), name)


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``rows`` with ``rank``, their place in their group from 0, and ``size``, the group's rows.

    A group is spread over as many tasks as its rows need.  Its share of each task
    is counted, and only those counts, one a task, are added up in one place.
    """
    laid = in_order(rows, [*group, *order], name)
    task = F.shiftright("place", TASK_BITS)
    shares = laid.groupBy(*group, task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = written(shares.select(
        *(F.col(c).alias(f"share_{c}") for c in group), "task",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"),
    ), f"{name}-shares")
    same = reduce(and_, (laid[c].eqNullSafe(shares[f"share_{c}"]) for c in group), task == shares["task"])
    return laid.join(shares, same).select(*rows.columns, (F.col("place") + F.col("shift")).alias("rank"), "size")
